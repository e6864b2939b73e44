"""Recognise licences from the sentences that a text holds and their order.

Every sentence is normalised and looked up among known licence sentences; a
licence is then a rule over the identifiers found: all of its sentences, in
order, with any other text between them.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GNU = {"gpl": "", "lgpl": "Lesser", "agpl": "Affero"}

# Identifier of each known sentence, as licences and notices print them.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or "
                     "substantial portions of the Software.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-use": "you may not use this file except in compliance with the License.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    # The headers of the GNU licences in the parts into which texts are cut; version 2 is printed with semicolons.
    "gnu-header-program": "This program is free software:",
    "gnu-header-library": "This library is free software:",
    **{f"gnu-header-{name}": "you can redistribute it and/or modify it under the terms of the GNU " + title + " General Public "
       "License as published by the Free Software Foundation;" for name, title in GNU.items()},
    **{f"gnu-header-v{version}": f"either version {version} of the License, or (at your option) any later version."
       for version in ("2", "2.1", "3")},
    **{f"gnu-header-{name}-v3": "you can redistribute it and/or modify it under the terms of the GNU " + title + " General Public "
       "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
       "later version." for name, title in GNU.items()},
    "gnu-sample-programs": "How to Apply These Terms to Your New Programs",
    "gnu-sample-libraries": "How to Apply These Terms to Your New Libraries",
    # Titles of full texts, in lower case as a line of a notice can begin with these words too.
    "apache-text": "apache license version 2.0, january 2004 http://www.apache.org/licenses/",
    "mpl2-text": "mozilla public license version 2.0",
    "gpl2-text": "gnu general public license version 2, june 1991",
    "gpl3-text": "gnu general public license version 3, 29 june 2007",
    "lgpl21-text": "gnu lesser general public license version 2.1, february 1999",
    "lgpl3-text": "gnu lesser general public license version 3, 29 june 2007",
    "agpl3-text": "gnu affero general public license version 3, 19 november 2007",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions "
                  "and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution.",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                   "or promote products derived from this software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                 "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                 "in all copies.",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "cc0-notice": "Licensed under CC0 1.0.",
    "all-rights": "All rights reserved.",
}

# Licence, and the sentences that state it.  All rules that fit are reported.
RULES = [
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-header", "apache-use"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("GPL-2.0-or-later", ["gnu-header-gpl", "gnu-header-v2"]),
    ("GPL-3.0-or-later", ["gnu-header-gpl", "gnu-header-v3"]),
    ("GPL-3.0-or-later", ["gnu-header-gpl-v3"]),
    ("LGPL-2.1-or-later", ["gnu-header-lgpl", "gnu-header-v2.1"]),
    ("LGPL-3.0-or-later", ["gnu-header-lgpl", "gnu-header-v3"]),
    ("LGPL-3.0-or-later", ["gnu-header-lgpl-v3"]),
    ("AGPL-3.0-or-later", ["gnu-header-agpl", "gnu-header-v3"]),
    ("AGPL-3.0-or-later", ["gnu-header-agpl-v3"]),
    ("GPL-2.0-only", ["gpl2-text"]),
    ("GPL-3.0-only", ["gpl3-text"]),
    ("LGPL-2.1-only", ["lgpl21-text"]),
    ("LGPL-3.0-only", ["lgpl3-text"]),
    ("AGPL-3.0-only", ["agpl3-text"]),
    ("Apache-2.0", ["apache-text"]),
    ("MPL-2.0", ["mpl2-text"]),
    ("Unlicense", ["unlicense"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("ISC", ["isc-grant"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("LicenseRef-All-Rights-Reserved", ["all-rights"]),
]

# The GNU licences end in a sample header, which doesn't state a licence.
# Possessive repeats need no stack, however many sentences there are.
_SAMPLE = r" gnu-sample-\S+(?: gnu-header-\S+)++"
# SPDX tags hold an identifier or several with operators between them.
_SPDX_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
_SPDX_TAG = rf"SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*+)"


def tagged_licenses(text: Column) -> Column:
    """The identifiers in the SPDX tags of a text, without the exceptions that follow ``WITH``."""
    tags = F.array_join(F.regexp_extract_all(text, F.lit(_SPDX_TAG), F.lit(1)), " OR ")
    names = F.regexp_replace(F.regexp_replace(tags, r"\s+WITH\s+[^\s()]+", ""), r"[()]", "")
    return F.filter(F.split(names, r"\s+(?:AND|OR)\s+"), lambda name: name != "")


def split_sentences(text: Column, sentences: Mapping[str, str] = SENTENCES) -> Column:
    """Cut a text after ``.``, ``:``, ``;``, ``!`` or ``?`` and at empty lines.

    A single line break continues the sentence, as licences are printed in
    lines of fixed width, unless the next line begins like a known sentence.
    """
    openings = sorted({" ".join(s.split()[:2]) for s in sentences.values() if s[:1].isupper()})
    opening = "|".join(re.sub(r"([^\w ])", r"\\\1", words) for words in openings)
    return F.split(text, r"(?<=[.:;!?])\s+|\n\s*\n" + (rf"|\n(?=[^\p{{L}}\n]*(?:{opening})\b)" if opening else ""))


def normalised(sentence: Column) -> Column:
    """Lower case, with everything but letters and digits (comment marks, list numbers, quotes) as one space."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def scan_licenses(docs: DataFrame, text: str = "text", sentences: Mapping[str, str] = SENTENCES,
                  rules: Sequence[tuple[str, Sequence[str]]] = RULES) -> DataFrame:
    """Add ``license_sentences`` and ``licenses`` to every row of ``docs``.

    ``license_sentences`` lists the identifiers of the known sentences in the
    order of the text; ``licenses`` lists the licences whose rules fit, sorted
    and each once.  If one licence's sentences are the beginning of another's
    that fits too, only the longer one counts.  Licences named in SPDX tags are
    listed as they are named there.  Both are empty for a NULL or
    empty text.  Existing columns with these names are replaced.  Each row is
    read on its own, so repeated rows stay and nothing is shuffled.
    """
    known = F.create_map(*[x for name, sentence in sentences.items() for x in (
        normalised(F.lit(sentence)), F.lit(name))])
    found = F.filter(F.transform(split_sentences(docs[text], sentences), lambda s: F.element_at(known, normalised(s))),
                     F.isnotnull)
    scanned = docs.withColumn("license_sentences", F.coalesce(found, F.array().cast("array<string>")))
    stating = F.split(F.regexp_replace(F.concat(F.lit(" "), F.array_join("license_sentences", " ")), _SAMPLE, ""), " ")

    def fits(needed: Sequence[str]) -> Column:
        """Whether the needed sentences occur in their order, whatever stands between them."""
        wanted = F.array(*map(F.lit, needed))
        return F.aggregate(stating, F.lit(0), lambda n, name: n + F.when(F.get(wanted, n) == name, 1).otherwise(0)) == len(needed)

    licenses = []
    for name, needed in rules:
        longer = [more for _, more in rules if len(more) > len(needed) and list(more[:len(needed)]) == list(needed)]
        fit = fits(needed)
        for more in longer:
            fit = fit & ~fits(more)
        licenses.append(F.when(fit, F.lit(name)))
    none = F.array().cast("array<string>")
    stated = F.when(F.size("license_sentences") > 0, F.array_compact(F.array(*licenses))).otherwise(none)
    tagged = F.when(F.contains(scanned[text], F.lit("SPDX-License-Identifier:")), tagged_licenses(scanned[text])).otherwise(none)
    return scanned.withColumn("licenses", F.array_sort(F.array_distinct(F.concat(stated, tagged))))
