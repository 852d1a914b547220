"""Schemas of the library's input records."""

# Default number of latent factors per vector in a factor model.
NUM_FACTORS = 50

PRODUCT_TEXT_COLUMNS = ("product_name", "categories", "image_url", "tags")

PRODUCTS = "product_id BIGINT, product_name STRING, categories STRING, image_url STRING, tags STRING"
RATINGS = "user_id BIGINT, product_id BIGINT, score DOUBLE, rated_at BIGINT"
EXPORT_LINES = "line_id BIGINT, file_name STRING, raw_line STRING"
RATING_FEED = f"event_id BIGINT, {RATINGS}, received_at TIMESTAMP"
PRODUCT_CHANGES = (
    f"change_id BIGINT, is_deleted BOOLEAN, {PRODUCTS}, changed_at TIMESTAMP"
)
USER_VECTORS = "user_id BIGINT, features ARRAY<DOUBLE>"
PRODUCT_VECTORS = "product_id BIGINT, features ARRAY<DOUBLE>"

# An ordered recommendation list: the recommended id and its score, best first.
RECS = "ARRAY<STRUCT<rid: BIGINT, r: DOUBLE>>"
