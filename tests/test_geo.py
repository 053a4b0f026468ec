"""Answers of a lookup service, and the exact round trip of exported text."""

from __future__ import annotations

import os
import uuid

from pyspark.sql.types import StructType

from meterwise.operators.geo import parse_geo_responses
from meterwise.sources.sinks import write_csv
from meterwise.sources.tables import read_csv


def test_parsed_answers(spark):
    answers = [  # made up in the shape of the service's answers
        (1, '{"country_code": "NL", "country_name": "Netherlands", "city": "Delft", "latitude": 52.0, "longitude": 4.4, "IPv4": "192.0.2.1"}'),
        (2, '{"country_code": "Not found", "IPv4": "192.0.2.2"}'),
        (3, "<html>Bad Request</html>"), (4, None), (5, ""), (6, "{}"),
    ]
    found = {r["id"]: r for r in parse_geo_responses(spark.createDataFrame(answers, "id int, response string")).collect()}
    assert {i: r["status"] for i, r in found.items()} == {1: "resolved", 2: "no_match", 3: "malformed", 4: "malformed", 5: "malformed", 6: "malformed"}
    assert (found[1]["city"], found[1]["latitude"], found[1]["postal"]) == ("Delft", 52.0, None)


def test_csv_round_trip(spark, scratch):
    texts = [None, "", "\\N", "\\\\N", "\\\\\\N", "N", "a,b", 'say "x"', "line\nbreak", " padded ", "back\\slash", "\\", "é"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    path = os.path.join(scratch, f"csv-{uuid.uuid4().hex}")
    write_csv(df, path)
    back = read_csv(spark, path, StructType(df.schema.fields))
    assert [r["text"] for r in back.orderBy("i").collect()] == texts
