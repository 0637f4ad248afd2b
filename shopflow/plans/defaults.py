"""Default query parameters: a day inside the data span, a reference date for ages, a sample query."""

DAY = "2025-06-10"
AS_OF = "2025-06-15"
ITEM_QUERY = "red"
FILM_QUERY = "red sea"
MIN_SCORE = 5.0
PAGE_NO = 1
PAGE_SIZE = 20
TOP_K = 10
# Starting offset per log-topic partition; partitions not listed are not read.
START_OFFSETS = {0: 50, 1: 1_000_000_000, 2: 2_000_000_040, 3: 3_500_000_000}
