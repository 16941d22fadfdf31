"""End-to-end tests for the load jobs, from files to tables. All file contents are synthetic."""

import csv
import io
import json
from dataclasses import replace

import pytest
from tablewash.plans import delivery, load
from tablewash.sinks.table import Table
from tablewash.sources.dataset import METADATA_COLUMNS, read_table
from tests.support import (
    film,
    page,
    rows_of,
    write_files,
)

HEADER = "userId,movieId,rating,timestamp\n"
RATINGS = [
    (None, None, None, None),
    (1, 1, 4.0, 5),
    (1, 1, 4.0, 5),
    (2, 1, 3.7, 6),
    (3, 9, 1.0, 7),
]


def make_metadata_csv(*rows: dict) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, METADATA_COLUMNS, extrasaction="ignore", lineterminator="\n"
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


@pytest.fixture
def inputs(tmp_path) -> load.Inputs:
    pages_a = [page(1, {"Box office": "$10–12 million", "Starring": ["B. Moss", None]})]
    pages_b = [page(1, {"Box office": "$5 million"}), page(2, {"Released": "2006"})]
    rows = [
        film(1, revenue="0", overview='a, "b"\nc'),
        film(2, release_date="1953-08-05"),
    ]
    return load.Inputs(
        write_files(tmp_path / "wiki", a=json.dumps(pages_a), b=json.dumps(pages_b)),
        write_files(
            tmp_path / "metadata",
            a=make_metadata_csv(*rows, film(3, adult="x", budget="y")),
        ),
        write_files(
            tmp_path / "rating files",
            a=f"{HEADER}1,1,4.0,5\n,,,\n",
            b=f"{HEADER}1,1,4.0,5\n2,1,3.7,6\n",
            c=f"{HEADER}3,9,1.0,7\n",
        ),
    )


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def rough_inputs(inputs, tmp_path) -> load.Inputs:
    write_files(tmp_path / "wiki", c="<html>", d=json.dumps([404, page(4)]))
    write_files(
        tmp_path / "metadata", b='id\n"cut', c=make_metadata_csv(film(4, budget="lots"))
    )
    write_files(
        tmp_path / "rating files",
        d="",
        e=f"{HEADER}1,1,four,1",
        f=f"{HEADER}3,9,1.0,7\n",
    )
    return inputs


def test_audit_reports_every_input_file(spark, rough_inputs, folder):
    audit_df = delivery.audit_delivery(spark, rough_inputs, folder)
    assert audit_df.count() == 13
    rating_files_df = audit_df.filter(
        "source_table = 'rating_files' AND elapsed_seconds > 0"
    ).selectExpr(
        "right(file, 1)",
        "accepted",
        "rows_loaded",
        "rows_rejected",
        "right(same_as, 1)",
    )
    assert rows_of(rating_files_df)[2:] == [
        ("c", True, 1, 0, None),
        ("d", False, 0, 0, None),
        ("e", True, 0, 1, None),
        ("f", True, 1, 0, "c"),
    ]
