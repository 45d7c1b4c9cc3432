"""Where a move happens: line stops, start and end markets, and market names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.operators.lines import CN, order_lines
from ordertrail.operators.sequence import number_rows


def line_sequence(
    move_order: DataFrame, order_product: DataFrame, order_product_location: DataFrame
) -> DataFrame:
    """Order lines with their stops, ranked per order by earliest start and by latest end.

    A line without stops appears once. Looking up the stop's location would change nothing
    (locations are unique per id), so it is not joined.
    """
    stops = order_product_location.select("order_product_sfid")
    lines = order_lines(move_order, order_product).select(
        CN, "order_product_sfid", "product_code", "start_market_code", "end_market_code",
        "start_ts", "end_ts",
    )
    rows = lines.join(stops, "order_product_sfid", "left").drop("order_product_sfid")
    # Ties may be numbered in any order; every column breaks them, so rows still tied are equal.
    rest = ["product_code", "start_market_code", "end_market_code"]
    by_start, by_end = ([F.asc_nulls_first(c) for c in [*rest, other]] for other in ("end_ts", "start_ts"))
    rows = number_rows(rows, CN, "start_ts", "start_rn", by_start)
    return number_rows(rows, CN, "end_ts", "end_rn", by_end, latest_first=True)


def order_markets(move_order: DataFrame, order_product: DataFrame) -> DataFrame:
    """Start and end market per order: the greatest start code and end code over its lines.

    The warehouse has always published these byte-wise maxima; they are not the first and
    last stop (``order_markets_first_last`` gives those).
    """
    lines = order_lines(move_order, order_product).filter(F.col(CN).isNotNull())
    return lines.groupBy(CN).agg(
        F.max("start_market_code").alias("start_market_code"),
        F.max("end_market_code").alias("end_market_code"),
    )


def with_market_names(markets: DataFrame, market_area: DataFrame) -> DataFrame:
    """Add market names for the start and the end role, as stored."""
    start = market_area.select(
        F.col("market_code").alias("start_market_code"), F.col("name").alias("start_market_name")
    )
    end = market_area.select(
        F.col("market_code").alias("end_market_code"), F.col("name").alias("end_market_name")
    )
    return markets.join(start, "start_market_code", "left").join(end, "end_market_code", "left")


def order_market_names(
    move_order: DataFrame, order_product: DataFrame, market_area: DataFrame
) -> DataFrame:
    """Order markets with the market names looked up once per role."""
    named = with_market_names(order_markets(move_order, order_product), market_area)
    return named.select(
        CN, "start_market_code", "start_market_name", "end_market_code", "end_market_name"
    )


def order_markets_first_last(move_order: DataFrame, order_product: DataFrame) -> DataFrame:
    """Start market of the earliest-starting line and end market of the latest-ending line."""
    lines = order_lines(move_order, order_product).filter(F.col(CN).isNotNull())
    # Among lines tied on time, the smallest start code and the greatest end code are taken.
    start = F.when(F.col("start_ts").isNotNull(), F.struct("start_ts", "start_market_code"))
    end = F.when(F.col("end_ts").isNotNull(), F.struct("end_ts", "end_market_code"))
    return lines.groupBy(CN).agg(
        F.min_by("start_market_code", start).alias("start_market_code"),
        F.max_by("end_market_code", end).alias("end_market_code"),
    )
