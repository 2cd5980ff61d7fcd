"""All stages of the corpus pipeline on small made-up tables."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"xx": ["ka", "lo", "mi", "ter", "un", "sha"], "yy": ["oe", "sti", "bru", "gno", "pfe", "wy"]}


def prose(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def write(spark, folder, docs, benchmark):
    rows = [(i, text, lang, "web", len(text) if text is not None else None) for i, (text, lang) in enumerate(docs)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, scratch_dir):
    rng = random.Random(3)
    clean = [(prose(rng, lang, 80), lang) for lang in ("xx", "yy") for _ in range(40)]
    passage = prose(rng, "xx", 15)
    footer = prose(rng, "yy", 9)
    docs = [
        *clean,
        (clean[0][0], "xx"),  # 80: copy
        (clean[1][0] + " ka", "xx"),  # 81: near copy
        (prose(rng, "xx", 40) + " " + passage + " " + prose(rng, "xx", 40), "xx"),  # 82: benchmark passage
        ("今天天气很好我们去公园散步吧 " * 5, None),  # 83: no learned language
        (None, "xx"),
        ("", None),
        ("12 34 --", None),  # 84 to 86: no text
        (prose(rng, "yy", 60), None),  # 87: label missing
        *[(prose(rng, "yy", 60) + "\n" + footer, "yy") for _ in range(8)],  # 88 to 95: shared footer
    ]
    write(spark, scratch_dir, docs, [(1, passage), (2, None)])
    table = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    columns = table.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, scratch_dir)
        assert table.columns == columns, name
    kept = {r.doc_id: r for r in table.collect()}
    assert set(kept) == set(range(96)) - {80, 81, 82, 83, 84, 85, 86}
    assert kept[87].lang == "yy"
    assert all(footer not in kept[i].text and len(kept[i].text.split()) == 60 and kept[i].n_chars == len(kept[i].text) for i in range(88, 96))
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in packed} == set(kept)


def test_empty_tables_pass_through(spark, scratch_dir):
    write(spark, scratch_dir, [], [])
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
