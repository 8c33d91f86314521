"""The standard city and state of each zip code, for customers and sellers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.text import title_case, without_accents


def plain_form(city: Column) -> Column:
    """The letters and numbers of a name in lower case, without accents: equal
    for all spellings of one city."""
    return F.regexp_replace(without_accents(F.lower(city)), r"[^\p{L}\p{N}]", "")


def standard_places(geolocation: DataFrame) -> DataFrame:
    """Per zip prefix its standard state, city and the city's plain form.

    The pair of state and city that most places of the prefix name is taken, and
    the city is written as most places of the state write it.  Ties go to the
    smaller text.
    """
    places = (geolocation.select(F.col("geolocation_zip_code_prefix").alias("zip"),
                                 F.upper("geolocation_state").alias("state"),
                                 title_case(F.col("geolocation_city")).alias("city"))
              .groupBy("zip", "state", "city").agg(F.count(F.lit(1)).alias("n"))
              .dropna().withColumn("plain", plain_form(F.col("city"))))
    most = lambda *by: F.struct((-F.col("n")).alias("n"), *by)
    spelling = (places.groupBy("state", "plain", "city").agg(F.sum("n").alias("n"))
                .groupBy("state", "plain").agg(F.min(most("city")).city.alias("standard_city")))
    chosen = (places.groupBy("zip", "state", "plain").agg(F.sum("n").alias("n"))
              .groupBy("zip").agg(F.min(most("state", "plain")).alias("most"))
              .select("zip", "most.state", "most.plain"))
    return chosen.join(spelling, ["state", "plain"]).select(
        "zip", F.col("state").alias("standard_state"), "standard_city", F.col("plain").alias("standard_plain"))


def standard_addresses(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Every customer and seller row with the standard city and state of its zip
    code, and what that changed.

    'unlisted': no place has the zip code, so city and state stay as they were;
    'none': they were standard; 'spelling': the city was written in another way;
    'place': another city or state.  `geolocation` has all cleaned places.
    """
    who = lambda rows, owner: rows.select(F.lit(owner).alias("owner"), *[
        F.col(f"{owner}_{c}").alias(c) for c in ("id", "zip", "city", "state")])
    rows = who(customers, "customer").unionByName(who(sellers, "seller"))
    city, state = F.col("city"), F.col("state")
    listed, same_state = F.col("standard_city").isNotNull(), state == F.col("standard_state")
    change = (F.when(~listed, "unlisted")
              .when(same_state & (city == F.col("standard_city")), "none")
              .when(same_state & (F.col("plain") == F.col("standard_plain")), "spelling")
              .otherwise("place"))
    return (rows.withColumn("plain", plain_form(city)).join(standard_places(geolocation), "zip", "left")
            .select("owner", "id", "zip", F.when(listed, F.col("standard_city")).otherwise(city).alias("city"),
                    F.when(listed, F.col("standard_state")).otherwise(state).alias("state"), change.alias("change")))
