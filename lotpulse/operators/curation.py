"""Shared cleaning steps: one row per response, current lot versions, clean bids.

Every job starts from these, so their plans are written once: a declared-schema scan,
filters that Parquet can push down, and one shuffle on the table's key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotpulse.functions.calendar import fiscal_quarter, fiscal_year
from lotpulse.functions.nps import has_text, score_label, valid_score
from lotpulse.functions.text import tidy


#: About as many rows of a large table as one shuffled partition should hold.
ROWS_PER_PARTITION = 500_000


def partitions_for(table: DataFrame) -> int:
    """Partitions for shuffles of a stored table, so that the memory of a task does not grow with it."""
    return -(-table.count() // ROWS_PER_PARTITION)


def spread(df: DataFrame, partitions: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over ``partitions``, if the session would use fewer."""
    if partitions <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(partitions, *keys)


def latest_version(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order_col``.

    Rows equal in key and order are copies, so any of them may be kept. ``row_number() = 1``
    lets Spark insert a map-side group limit before the shuffle, so only one candidate per
    key and partition crosses the network.
    """
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    return df.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")


def distinct_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Drop copies of rows that share a key (the copies are identical)."""
    return df.dropDuplicates(list(keys))


def label_responses(df: DataFrame) -> DataFrame:
    """Add label, fiscal year and quarter and the comment flag to response rows."""
    d = F.col("nps_submitted_date")
    return df.withColumns({
        "nps_score_label": score_label(),
        "fiscal_year": fiscal_year(d),
        "fiscal_quarter": fiscal_quarter(d),
        "has_comment": has_text(),
    })


def valid_responses(responses: DataFrame) -> DataFrame:
    """One labelled row per distinct response_id whose score is an integer 0-10."""
    return label_responses(distinct_by_key(responses.where(valid_score()), "response_id"))


def tidy_text(c: str):
    """Text with surrounding white space removed and lower-cased; null stays null."""
    return tidy(F.col(c))


def current_lots(lots: DataFrame) -> DataFrame:
    """One row per lot_id: its latest version, with tidy industry text."""
    return latest_version(lots, "lot_id", "loaded_at").withColumn("industry", tidy_text("industry"))


def sold_lots(lots: DataFrame) -> DataFrame:
    """Current lots whose latest version is sold. The status filter must follow the
    version pick: a later correction can cancel a sale."""
    return current_lots(lots).where(F.col("status") == "sold")


def clean_bids(bids: DataFrame) -> DataFrame:
    """One row per distinct bid_id with the channel trimmed and lower-cased."""
    return distinct_by_key(bids, "bid_id").withColumn("bid_type", tidy_text("bid_type"))
