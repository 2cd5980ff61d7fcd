"""marketlake: marketplace analytics on Spark.

Raw exports of an online marketplace (orders, items, payments, reviews,
products, customers, sellers, postal geolocation and a category lookup)
are deduplicated and flagged into a staging layer, modelled as a star
schema with payments allocated to items, and widened into analytics marts.
Reports, profiles and data checks run over any of those layers.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation made of
built-in Spark expressions, so Catalyst plans the whole chain.
"""

from marketlake.session import configure_session

__all__ = ["configure_session"]
