"""Built-in licence catalogue: full texts, standard file headers and common one-line notices."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sentence templates for one-line licence notices.
_SUBJECTS = (
    "",
    "This work is ",
    "This file is ",
    "This project is ",
    "This software is ",
    "Text is ",
)
_VERBS = ("licensed", "released", "distributed", "available")
_NOTICE_TEMPLATES = [
    f"{subject}{verb} under {article}%s{suffix}"
    for subject in _SUBJECTS
    for verb in _VERBS
    for article, suffix in (
        ("", ""),
        ("the ", ""),
        ("the ", " License"),
        ("a ", " License"),
    )
]

# Maps each SPDX identifier to its usage terms and aliases.
_NAMED_LICENSES = {
    "0BSD": ("permissive", ["Zero-Clause BSD", "BSD Zero Clause"]),
    "Apache-2.0": ("permissive", ["Apache License, Version 2.0", "Apache License 2.0"]),
    "BSD-2-Clause": ("permissive", ["2-Clause BSD", "Simplified BSD"]),
    "BSD-3-Clause": ("permissive", ["3-Clause BSD", "New BSD"]),
    "CC0-1.0": ("public_domain", ["CC0", "CC0 1.0 Universal"]),
    "ISC": ("permissive", []),
    "MIT": ("permissive", []),
    "MPL-2.0": (
        "share_alike",
        ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    ),
    "Unlicense": ("public_domain", []),
    "Zlib": ("permissive", []),
}
_GNU_NAMES = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_GNU_VERSIONS = (
    ("GPL", "2.0"),
    ("GPL", "3.0"),
    ("LGPL", "2.1"),
    ("LGPL", "3.0"),
    ("AGPL", "3.0"),
)
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_TERMS = {
    "BY": "permissive",
    "BY-SA": "share_alike",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}


def _build_license_definitions() -> dict[str, tuple[str, list[str]]]:
    licenses = dict(_NAMED_LICENSES)
    for variant, version in _GNU_VERSIONS:
        name = f"GNU {_GNU_NAMES[variant]} Public License"
        short_version = version.removesuffix(".0")
        aliases = [
            f"{name}, version {short_version}",
            f"{name} v{version}",
            f"{variant}v{short_version}",
        ]
        licenses[f"{variant}-{version}"] = ("share_alike", aliases)
    for code, terms in _CC_TERMS.items():
        name = (
            f"Creative Commons {'-'.join(map(_CC_ELEMENTS.get, code.split('-')))} 4.0"
        )
        licenses[f"CC-{code}-4.0"] = (terms, [name, f"{name} International"])
    return licenses


def _read_license_texts(license_id: str) -> list[str]:
    """Return the bundled licence text or standard header with and without titles, or an empty list if there is none."""
    file = resources.files("tierbook.llm").joinpath(
        "license_texts", f"{license_id}.txt"
    )
    titles = (
        "",
        f"{license_id} License",
        f"The {license_id} License",
        f"The {license_id} License ({license_id})",
    )
    return (
        [f"{title}\n{file.read_text(encoding='utf-8')}" for title in titles]
        if file.is_file()
        else []
    )


def _string_array_literal(values: list[str]) -> Column:
    return F.lit(values).cast("array<string>")


def load_builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Load the catalogue as `license_id`, `terms` and `text` rows. Add custom licences with `unionByName`."""
    entries = [
        ("LicenseRef-All-Rights-Reserved", "reserved", [], ["All rights reserved."])
    ]
    for license_id, (terms, aliases) in _build_license_definitions().items():
        texts = [
            f"SPDX-License-Identifier: {license_id}",
            *_read_license_texts(license_id),
        ]
        entries.append((license_id, terms, [license_id, *aliases], texts))
    entries_array = F.array(
        *[
            F.struct(
                F.lit(entry[0]), F.lit(entry[1]), *map(_string_array_literal, entry[2:])
            )
            for entry in entries
        ]
    )
    licenses = (
        spark.range(1)
        .select(F.inline(entries_array))
        .toDF("license_id", "terms", "names", "texts")
    )
    notices = F.transform(
        "names",
        lambda name: F.transform(
            _string_array_literal(_NOTICE_TEMPLATES),
            lambda template: F.printf(template, name),
        ),
    )
    return licenses.select(
        "license_id",
        "terms",
        F.explode(F.concat("texts", F.flatten(notices))).alias("text"),
    )
