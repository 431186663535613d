"""A job described by a JSON mapping loads real files. The files are made up for the test."""

import json
from datetime import datetime

from dropwise.plans.landing import plan_load
from dropwise.sources.config import config_from_mapping
from dropwise.sources.objects import FileObjectStore

JOB = {
    "people": {"name": "People", "patternMatcher": "/person/", "delimiter": ",", "inputSchemaPath": "person.json", "outputTableName": "persons"},
    "firms": {"name": "Firms", "patternMatcher": "/company/", "delimiter": ";", "inputSchemaPath": "company.json", "outputTableName": "companies"},
}
SCHEMAS = {"person.json": '{"id": "string", "name": "string"}', "company.json": '{"id": "string", "name": "string", "town": "string"}'}
FILES = {
    "person/a1.csv": ["1,Ann", "2,Bo"], "person/a2.csv": ["3,Cy", "4,Di"],
    "company/all.txt": [f"{i};Firm {i};Town" for i in range(5)],
}


def test_job_file_loads_every_source(spark, tmp_path):
    for name, lines in FILES.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines) + "\n")
    names = ["person/a[12].csv", "company/all.txt"]
    notices = spark.createDataFrame(
        [(str(i), datetime(2024, 1, 1), json.dumps({"event": {"bucket": "landing", "name": n}})) for i, n in enumerate(names)],
        "message_id string, publish_time timestamp, body string")
    load = plan_load(notices, FileObjectStore(spark), config_from_mapping(JOB, SCHEMAS, spark).require_valid(), f"{tmp_path}/", persist=False)
    rows = sorted((r.source_key, *r["values"]) for r in load.accepted().collect())
    assert rows == sorted([("people", *line.split(",")) for f in ("person/a1.csv", "person/a2.csv") for line in FILES[f]]
                          + [("firms", *line.split(";")) for line in FILES["company/all.txt"]])
    assert load.quarantine().count() == 0
