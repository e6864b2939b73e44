"""Licence rules on whole, wrapped and incomplete licence texts."""

from __future__ import annotations

import textwrap

from basketlens.llm.license_scan import RULES, SENTENCES, scan_licenses
from tests.llm.rows import documents, odd_documents


def found(spark, *texts):
    docs = documents(spark, [(i, text, "a") for i, text in enumerate(texts)])
    return [r["licenses"] for r in scan_licenses(docs).orderBy("doc_id").collect()]


def test_wrapped_and_commented_licence(spark):
    names = ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]
    sentences = [SENTENCES[name] for name in names]
    three = "\n".join(f" * {line}" for line in textwrap.wrap(" ".join(sentences), 60))
    two = f"{sentences[0]}\n\n1. {sentences[1]}\n2. {sentences[2]}\n"
    assert found(spark, three, two, " ".join(sentences[2::-1]), sentences[0]) == [["BSD-3-Clause"], ["BSD-2-Clause"], [], []]


def test_notice_after_a_line_without_an_end(spark):
    assert found(spark, "and so on,\nReleased under the MIT License.", "We like the MIT License.",
                 "All rights reserved. LICENSED UNDER CC BY-NC 4.0") == [["MIT"], [], ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"]]


def gnu_header(subject, title, foundation, version):
    """The header as the GNU licences print it, in lines of fixed width."""
    text = (f"This {subject} you can redistribute it and/or modify it under the terms of the GNU {title} as published by the Free "
            f"Software Foundation{foundation} either version {version} of the License, or (at your option) any later version.")
    return "\n".join(f"# {line}" for line in textwrap.wrap(text, 70))


def test_gnu_headers(spark):
    gpl3 = gnu_header("program is free software:", "General Public License", ",", "3")
    title = "          GNU GENERAL PUBLIC LICENSE\n             Version 3, 29 June 2007\n\n Copyright (C) 2007"
    assert found(
        spark, gpl3, gnu_header("program is free software;", "General Public License", ";", "2"),
        gnu_header("library is free software;", "Lesser General Public License", ";", "2.1"),
        gnu_header("program is free software:", "Affero General Public License", ",", "3"),
        f"{title}\n\n    How to Apply These Terms to Your New Programs\n\n{gpl3}\n",
    ) == [["GPL-3.0-or-later"], ["GPL-2.0-or-later"], ["LGPL-2.1-or-later"], ["AGPL-3.0-or-later"], ["GPL-3.0-only"]]


def test_full_texts_and_tags(spark):
    apache = "      Apache License\n   Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\n TERMS AND CONDITIONS"
    tags = "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */\n// SPDX-License-Identifier: 0BSD\nint x;"
    assert found(spark, apache, "Mozilla Public License Version 2.0\n=====\n\n1. Definitions", tags) == [
        ["Apache-2.0"], ["MPL-2.0"], ["0BSD", "GPL-2.0-only", "MIT"]]


def test_every_rule_finds_its_sentences(spark):
    got = found(spark, *("\n\n".join(SENTENCES[name] for name in needed) for _, needed in RULES))
    assert [(name, licenses) for (name, _), licenses in zip(RULES, got) if name not in licenses] == []


def test_odd_rows(spark):
    docs = odd_documents(spark)
    got = scan_licenses(docs).collect()
    assert len(got) == docs.count() and all(r["licenses"] == [] for r in got)
    assert scan_licenses(docs.limit(0)).count() == 0


def test_thousands_of_sentences_between_two_of_a_licence(spark):
    between = "Released under the MIT License.\n\n" * 20_000
    text = f"{SENTENCES['mit-grant']}\n\n{between}{SENTENCES['mit-condition']}"
    assert found(spark, text, between + "SPDX-License-Identifier: MIT" + " OR MIT" * 20_000) == [["MIT"], ["MIT"]]
