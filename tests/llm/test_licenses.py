"""Tests for license detection on common notices and likely false positives."""

from holdfast.llm.licenses import scan_licenses
from tests.builders import physical_plan
from tests.llm import corpus

# The copyright holder is fictitious.
BSD = """/* Copyright (c) 2020 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without modification, are permitted.
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must
 *    reproduce the above copyright notice.
"""
ENDORSEMENT_CLAUSE = (
    " * 3. Its name may not be used to endorse or promote products derived from it. */"
)
ADVERTISING_CLAUSE = (
    " * 3. All advertising materials mentioning features of it must say so.\n"
)
MIT = [
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this.",
    "The above copyright notice and this permission notice shall be included in all copies.",
]
GNU = """# You can redistribute it and/or modify it under the terms of the GNU {} Public
# License as published by the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""

NOTICES = {
    "Text before.\nReleased under the MIT License.\nText after.": (
        ["MIT"],
        "permissive",
    ),
    "no full stop!!\nLICENSED UNDER THE APACHE LICENCE, V. 2.0": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "non_commercial"),
    "Available under a Creative Commons Attribution-ShareAlike 3.0 License": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Shared under CC-BY-ND": (["CC-BY-ND"], "no_derivatives"),
    "It is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    GNU.format("General", 2): (["GPL-2.0-or-later"], "copyleft"),
    GNU.format("Lesser General", 2.1): (["LGPL-2.1-or-later"], "copyleft"),
    "Distributed under AGPLv3+": (["AGPL-3.0-or-later"], "copyleft"),
    "// SPDX-License-Identifier: MIT OR GPL-2.0-only": (
        ["GPL-2.0-only", "MIT"],
        "copyleft",
    ),
    "This is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    " ".join(MIT): (["MIT"], "permissive"),
    BSD: (["All-Rights-Reserved", "BSD-2-Clause"], "permissive"),
    BSD + ENDORSEMENT_CLAUSE: (["All-Rights-Reserved", "BSD-3-Clause"], "permissive"),
    BSD
    + ADVERTISING_CLAUSE
    + ENDORSEMENT_CLAUSE: (["All-Rights-Reserved", "BSD-4-Clause"], "permissive"),
    "This work is dedicated to the public domain.": (
        ["Public-Domain"],
        "public_domain",
    ),
    "Tous droits réservés.": (["All-Rights-Reserved"], "proprietary"),
    "Lizenziert unter einer Creative Commons Namensnennung - Nicht-kommerziell 4.0 Lizenz.": (
        ["CC-BY-NC-4.0"],
        "non_commercial",
    ),
    "Mise à disposition selon les termes de la Licence CC Attribution - Pas de Modification": (
        ["CC-BY-ND"],
        "no_derivatives",
    ),
    "Esta obra está bajo una Licencia Creative Commons Atribución-CompartirIgual 4.0.": (
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    "Permission is granted to anyone to use this software for any purpose. Some terms apply. "
    "1. The origin of this software must not be misrepresented.": (
        ["Zlib"],
        "permissive",
    ),
    "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n"
    "Everyone is permitted to copy and distribute verbatim copies.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Apache 2.0\n\nTERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Der Code steht unter der MIT-Lizenz.": (["MIT"], "permissive"),
    "Licensed under https://creativecommons.org/licenses/by-nc-sa/3.0/": (
        ["CC-BY-NC-SA-3.0"],
        "non_commercial",
    ),
    "SPDX-License-Identifier: 0BSD OR EUPL-1.2": (["0BSD", "EUPL-1.2"], "copyleft"),
    "It is licensed under the SIL Open Font License, Version 1.1.": (
        ["OFL-1.1"],
        "copyleft",
    ),
    "filler and more. " * 5_000 + "Released under CC0.": (["CC0-1.0"], "public_domain"),
}
TEXTS_WITHOUT_NOTICES = [
    "She studied at MIT and wrote about the GNU General Public License.",
    "This file is not licensed under the MIT License.",
    "It was released under pressure. Apache License 2.0 is a long text.",
    "This isn't licensed under the MIT License, and cannot be distributed under the GPL.",
    "Der Code steht nicht unter der MIT-Lizenz.",
    "Ce texte n'est pas publié sous licence MIT.",
    "Esta obra no está bajo licencia MIT.",
    "The pilot's licence was suspended.",
    " ".join(reversed(MIT)),
    *corpus.EDGE_CASE_TEXTS,
]


def test_detects_license_notices_and_ignores_mentions(spark):
    expected = NOTICES | dict.fromkeys(TEXTS_WITHOUT_NOTICES, ([], "none"))
    rows = [(None, text) for text in expected] * 2
    scanned_df = scan_licenses(
        corpus.with_conflicting_columns(corpus.documents(spark, rows))
    )
    actual = scanned_df.collect()
    assert len(actual) == len(rows) and corpus.get_conflicting_column_values(
        actual
    ) == {corpus.CONFLICTING_COLUMNS}
    assert [(r.licenses, r.license_category) for r in actual] == [
        expected[r.text] for r in actual
    ]


def test_scan_avoids_python_udfs_and_shuffles(spark, small_dir):
    scanned_df = scan_licenses(spark.read.parquet(f"{small_dir}/documents.parquet"))
    assert not any(
        name in physical_plan(scanned_df) for name in ("Python", "Arrow", "Exchange")
    )
    mentions_license = "lower(text) RLIKE 'licens|rights reserved'"
    flag_pairs = (
        scanned_df.selectExpr(mentions_license, "size(licenses) > 0")
        .distinct()
        .collect()
    )
    assert sorted(flag_pairs) == [(False, False), (True, True)]
