"""XML export of day plans for traffic simulation: one plan per person, with alternating activities and trips.

Each element is one row and one line of its file, so a plan of any length is written and read without buffering it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    format_string,
    isnotnull,
    lit,
    pmod,
    posexplode,
    stack,
    struct,
    to_xml,
    when,
)

from tripweave.sources.exports import replace_export

OPENING = '<?xml version="1.0" encoding="UTF-8"?><plans>'
CLOSING = "</plans>"

# The CSV writer is the only Spark writer for plain lines that supports a custom file extension.
_LINE_OPTIONS = {
    "extension": "xml",
    "sep": "\x01",
    "quote": "",
    "escape": "",
    "ignoreLeadingWhiteSpace": "false",
}


def _xml_element(tag: str, **attributes: str) -> Column:
    fields = (col(column).alias(f"_{name}") for name, column in attributes.items())
    return concat(lit("  "), to_xml(struct(*fields), {"rowTag": tag}))


def _build_xml_lines(
    activities: DataFrame, columns: list[str], num_files: int
) -> DataFrame:
    """Build the sorted XML lines, with one partition per output file."""
    has_trip = isnotnull("next_mode")
    fragments = array(
        when(
            col("activity_no") == 0, format_string('<plan person_id="%d">', "person_id")
        ),
        _xml_element("activity", **{name: name for name in columns}),
        when(
            has_trip,
            _xml_element(
                "trip", mode="next_mode", departure="end_time", duration="next_duration"
            ),
        ),
        when(~has_trip, "</plan>"),
    )
    file_id = pmod(F.hash("person_id"), num_files).alias("file")
    body = activities.select(
        file_id,
        lit(1).alias("section"),
        "person_id",
        "activity_no",
        posexplode(fragments),
    )
    root_tags = stack(*map(lit, (2, 0, OPENING, 2, CLOSING))).alias("section", "col")
    root_lines = activities.sparkSession.range(num_files).select(
        col("id").cast("int").alias("file"), root_tags
    )
    lines = (
        body.filter("col IS NOT NULL")
        .unionByName(root_lines, allowMissingColumns=True)
        .repartitionById(num_files, "file")
    )
    return lines.sortWithinPartitions(
        "section", "person_id", "activity_no", "pos"
    ).select("col")


def export_plans(activities: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Replace an export with the plans from `build_planned_activities`, and return the activities read back from it."""
    spark = activities.sparkSession
    schema = activities.drop("next_duration").schema
    lines = _build_xml_lines(
        activities, schema.names, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    path = replace_export(
        spark, base_dir, name, lines.write.options(**_LINE_OPTIONS).csv
    )
    xml_schema = ", ".join(
        f"_{field.name} {field.dataType.simpleString()}" for field in schema
    )
    elements = spark.read.xml(
        path, "activity", xml_schema, ignoreSurroundingSpaces=False, mode="FAILFAST"
    )
    return elements.toDF(*schema.names)
