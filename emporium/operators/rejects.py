"""Raw values that cleaning turns into NULL because they do not parse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.parsing import lenient_number, lenient_timestamp, whole_number
from emporium.functions.text import clean_text
from emporium.schemas import CLEANING_RULES


def rejected_cells(raw: DataFrame, table: str) -> DataFrame:
    """The values of one raw table that its cleaning rule reads as a time or a
    number and cannot parse, as received, with the rows that hold each.  Missing
    cells are not rejected.  All columns are looked at in one pass."""
    rule = CLEANING_RULES[table]
    parsers = {**dict.fromkeys(rule.timestamps, lenient_timestamp), **dict.fromkeys(rule.numbers, lenient_number),
               **dict.fromkeys(rule.whole_numbers, whole_number)}
    cells = []
    for column, parse in parsers.items():
        text = clean_text(F.col(column))
        cells.append(F.struct(F.lit(column).alias("column_name"),
                              F.when((text != "") & parse(text).isNull(), F.col(column)).alias("value")))
    return (raw.select(F.inline(F.array(*cells))).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "occurrences"))


def rejected_values(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """The rejected cells of all given tables, by table name."""
    return reduce(DataFrame.unionByName, [rejected_cells(raw, table) for table, raw in raw_tables.items()])
