"""Identify facilities run by the same operator from their shared contact details."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    length,
    row_number,
    size,
    when,
)

from starloom.functions.text import digits, lower_trim
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup_join
from starloom.register.records import read_current_facilities
from starloom.storage.scratch import materialize

MIN_PHONE_DIGITS = 7
# Above this limit, a contact is a placeholder (e.g. a help line) and implies no shared operator.
MAX_FACILITIES_PER_CONTACT = 10


def _normalize_phone(column: str) -> Column:
    number = digits(column)
    is_placeholder = number.rlike(r"\A(.)\1*+\z")
    return when((length(number) >= MIN_PHONE_DIGITS) & ~is_placeholder, number)


def build_shared_contact_edges(facilities: DataFrame) -> DataFrame:
    """Build edges (a, b) from each shared contact's lowest facility code to all codes using it."""
    email = when(col("email_address").contains("@"), lower_trim("email_address"))
    contacts = array_distinct(
        array(
            _normalize_phone("phone_number"),
            _normalize_phone("alternate_number"),
            email,
        )
    )
    contact_window = Window.partitionBy("contact")
    return (
        facilities.select("facility_code", explode(contacts).alias("contact"))
        .where("contact IS NOT NULL")
        # Limit + 1 rows suffice to detect a placeholder. Each task applies this cap pre-shuffle.
        .withColumn("place", row_number().over(contact_window.orderBy("facility_code")))
        .where(col("place") <= MAX_FACILITIES_PER_CONTACT + 1)
        .groupBy("contact")
        .agg(collect_list("facility_code").alias("codes"))
        .where(size("codes").between(2, MAX_FACILITIES_PER_CONTACT))
        .selectExpr("array_min(codes) AS a", "explode(codes) AS b")
    )


def contact_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group facilities by shared phone or email, with each network's size and state count."""
    fields = ["state", "phone_number", "alternate_number", "email_address"]
    facilities = materialize(read_current_facilities(spark, data_dir, fields))
    components = connected_components(build_shared_contact_edges(facilities))
    components = components.withColumnRenamed("node", "facility_code")
    facility_states = facilities.select("facility_code", "state")
    members = lookup_join(facility_states, components, ["facility_code"], skewed=False)
    networks = members.groupBy("component").agg(
        F.min("facility_code").alias("network_code"),
        count("*").alias("network_size"),
        count_distinct("state").alias("states"),
    )
    return lookup_join(members, networks, ["component"]).drop("state", "component")
