import hashlib
import textwrap
from importlib import resources

from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tierbook.llm.license_catalogue import load_builtin_catalogue
from tierbook.llm.licenses import scan_licenses


def read_license_text(license_id):
    return (
        resources.files("tierbook.llm")
        .joinpath("license_texts", f"{license_id}.txt")
        .read_text()
    )


def test_detects_reformatted_licenses_but_not_modified_terms(spark):
    mit = read_license_text("MIT")
    bsd = read_license_text("BSD-3-Clause")
    commented_mit = textwrap.indent(
        textwrap.fill(mit.replace("sublicense", "sub-licence").upper(), 50), " * "
    )
    bulleted_bsd = (
        bsd.replace("1.", "*")
        .replace("2.", "(b)")
        .replace("HOLDER OR", "OWNER OR")
        .replace(" and ", " & ")
    )
    # The copyright holders are fictitious.
    cases = [
        (
            f"The MIT Licence\r\n\r\nCopyright (c) 2019 Ann Example\r\n/*\n{commented_mit}\n*/",
            "MIT",
            ["MIT"],
            "permissive",
        ),
        (
            f"# © Example Ltd\n(C) 1999 Bo Sample\n{bulleted_bsd}",
            "BSD-3-Clause",
            ["BSD-3-Clause"],
            "permissive",
        ),
        (mit.replace("free of charge", "for a fee"), None, [], None),
        (
            f"{read_license_text('MPL-2.0')}\n\n{generate_text(1, 50)}",
            None,
            ["MPL-2.0"],
            "share_alike",
        ),
        (
            f"{generate_text(2, 100_000)}\nLicenced under CC BY-NC 4.0.\n// SPDX-License-Identifier: ISC",
            None,
            ["CC-BY-NC-4.0", "ISC"],
            "restricted",
        ),
        (
            "Text.\nCopyright 2020 Example. All rights reserved.",
            None,
            ["LicenseRef-All-Rights-Reserved"],
            "reserved",
        ),
        ("This is not released under the MIT License.", None, [], None),
        *[(text, None, [], None) for text in EDGE_CASE_TEXTS],
    ]
    rows = [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    result_df = scan_licenses(
        make_documents_df(spark, [*rows, rows[0], (None, mit)]),
        load_builtin_catalogue(spark),
    )
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)] + [
        (None, "MIT", ["MIT"], "permissive")
    ]
    assert_same_rows(
        result_df.select("doc_id", "text_license", "licenses", "terms"), expected
    )


def test_full_license_text_takes_precedence_over_all_rights_reserved(spark):
    text = f"Copyright (c) 2001 Example\nAll rights reserved.\n\n{read_license_text('BSD-2-Clause')}"
    result = scan_licenses(
        make_documents_df(spark, [(1, text)]), load_builtin_catalogue(spark)
    ).first()
    assert (result.text_license, result.terms) == ("BSD-2-Clause", "permissive")


def test_handles_custom_catalogue_above_broadcast_limit_and_empty_inputs(
    spark, monkeypatch
):
    monkeypatch.setattr("tierbook.llm.licenses.MAX_BROADCAST_ENTRIES", 0)
    schema = "license_id string, terms string, text string"
    catalogue_df = make_df(
        spark,
        schema,
        [
            ("House", "restricted", "Ask first!"),
            ("Blank", "reserved", "--"),
            (None, None, None),
        ],
    )
    docs = make_documents_df(spark, [(1, "Hello\nASK, first"), (2, None)])
    first, second = scan_licenses(docs, catalogue_df).orderBy("doc_id").collect()
    assert first.digest == hashlib.sha256(b"helloaskfirst").hexdigest()
    assert (first.findings, second.findings) == ([("line", 1, "House")], [])
    assert (
        scan_licenses(docs, make_df(spark, schema, [])).filter("terms IS NULL").count()
        == 2
    )
    assert scan_licenses(make_documents_df(spark, []), catalogue_df).collect() == []
