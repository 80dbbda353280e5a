"""Spreadsheet exports: headers normalised, everything text, one row per caller."""

import datetime as dt
import os

from bridgelens.sources.mapping import contracts_lookup, normalise_header, read_mapping


def test_normalise_header():
    assert normalise_header("  XCall Caller ") == "xcall_caller"
    assert normalise_header("Contract  Author") == "contract_author"
    assert normalise_header("Description (free text)") == "description_free_text"


def test_read_mapping_keeps_text_and_stamps_time(spark, scratch):
    # A made-up two-row sheet with untidy headers and a numeric-looking column.
    path = os.path.join(scratch, "sheet.csv")
    with open(path, "w") as f:
        f.write("XCall Caller,Contract Name,Chain Id\n0xAbC,Made-up A,0001\n0xabc,Made-up B,2\n")
    at = dt.datetime(2024, 3, 31, tzinfo=dt.timezone.utc)
    df = read_mapping(spark, path, at)
    assert df.columns == ["xcall_caller", "contract_name", "chain_id", "extracted_at"]
    assert dict(df.dtypes)["chain_id"] == "string"
    assert sorted(r.chain_id for r in df.collect()) == ["0001", "2"]
    one = contracts_lookup(df).collect()
    assert [(r.xcall_caller, r.contract_name) for r in one] == [("0xabc", "Made-up A")]
