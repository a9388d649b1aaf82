"""Licence recognition by known sentences and ordered rules.

A text is cut into sentences, each is normalised (lower case, letters and digits
only) and mapped to the identifier of a known licence sentence. Known sentences
are cut the same way, and one with an end inside has an identifier for each
part. The identifiers in text order are then matched against rules, each an
ordered run of identifiers. Everything is a column expression within the document's row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known sentences as they are written, by identifier.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-notice-2": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "apache2-notice": "Licensed under the Apache License, Version 2.0.",
    "apache2-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache2-condition": "you may not use this file except in compliance with the License.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc0-notice": "Released under CC0 1.0.",
    "reserved": "All rights reserved.",
}
#: Licence, its kind, and the sentences that state it, in order. Longer rules come before rules they contain.
RULES = (
    ("BSD-3-Clause", "permissive", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", "permissive", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", "permissive", ("mit-grant", "mit-condition")),
    ("MIT", "permissive", ("mit-notice",)),
    ("MIT", "permissive", ("mit-notice-2",)),
    ("Apache-2.0", "permissive", ("apache2-grant", "apache2-condition")),
    ("Apache-2.0", "permissive", ("apache2-notice",)),
    ("ISC", "permissive", ("isc-grant",)),
    ("GPL-3.0", "copyleft", ("gpl3-notice",)),
    ("GPL-3.0-or-later", "copyleft", ("gpl-grant",)),
    ("MPL-2.0", "copyleft", ("mpl2-notice",)),
    ("CC-BY-4.0", "permissive", ("cc-by-notice",)),
    ("CC-BY-SA-4.0", "copyleft", ("cc-by-sa-notice",)),
    ("CC-BY-NC-4.0", "restricted", ("cc-by-nc-notice",)),
    ("CC0-1.0", "permissive", ("cc0-notice",)),
    ("all-rights-reserved", "restricted", ("reserved",)),
)
HINT = r"(?i)licen[sc]e|redistribut|permission|copyright|all\s+rights\s+reserved|released\s+under|free\s+software"
#: Where sentences end. The abbreviation before a version number (v. 2.0) ends none.
SENTENCE_END = r"\r?\n|(?<=[.;:!?])(?!(?<=\b[vV]\.)\s+\d)\s+"
#: Identifiers and texts of the parts of each known sentence, in order.
PARTS = {key: {f"{key}/{n}" if n else key: part for n, part in enumerate(re.split(SENTENCE_END, sentence))}
         for key, sentence in SENTENCES.items()}


def wrapped_line() -> str:
    """Pattern of a line break inside a sentence.

    It stands between lower-case letters, after a comma, or between two words
    that follow one another in a known sentence (``Public`` and ``License``).
    """
    space = r"[ \t]*\r?\n[ \t]*"
    pairs = {pair for s in SENTENCES.values() for pair in zip(s.split(), s.split()[1:])}
    known = [rf"(?<=(?<![\p{{L}}\p{{N}}]){re.escape(a)}){space}(?={re.escape(b)}(?![\p{{L}}\p{{N}}]))" for a, b in sorted(pairs)
             if not ((a[-1].islower() or a[-1] == ",") and (b[0].islower() or b[0] == "("))]
    return rf"(?=[ \t\r\n])(?:(?<=[\p{{Ll}},]){space}(?=[\p{{Ll}}(])|{'|'.join(known)})"


def normalised(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences in text order.

    A line break inside a sentence is white space; any other ends it.
    """
    sentences = F.split(F.regexp_replace(text, wrapped_line(), " "), SENTENCE_END)
    known = F.create_map(*[c for parts in PARTS.values() for k, s in parts.items() for c in (normalised(F.lit(s)), F.lit(k))])
    hinted = F.filter(sentences, lambda s: s.rlike(HINT) | s.rlike(r"(?i)^\W*you may not use"))
    return F.filter(F.transform(hinted, lambda s: F.element_at(known, normalised(s))), lambda i: i.isNotNull())


def scan_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``sentences`` recognised, ``licences`` and ``kinds`` for every row.

    A rule matches where its sentences follow one another, with any unknown text
    between them. Sentences that a longer rule used do not count again. NULL and
    empty texts have no licences.
    """
    text = F.col("text").cast("string")
    none = F.array().cast("array<string>")
    found = docs.select(F.col("doc_id").cast("long"), F.when(text.rlike(HINT), sentence_ids(text)).otherwise(none).alias("sentences"))
    rest = F.concat(F.lit("|"), F.array_join("sentences", "||"), F.lit("|"))
    licences, kinds = [], []
    for name, kind, rule in RULES:
        run = "|" + "||".join(part for key in rule for part in PARTS[key]) + "|"
        licences.append(F.when(rest.contains(run), F.lit(name)))
        kinds.append(F.when(rest.contains(run), F.lit(kind)))
        rest = F.replace(rest, F.lit(run), F.lit("")) if len(rule) > 1 else rest
    return found.select("doc_id", "sentences", *[
        F.array_distinct(F.array_compact(F.array(*c))).alias(n) for c, n in ((licences, "licences"), (kinds, "kinds"))])


def licence_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated in each document of the ``documents`` table."""
    return scan_licences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
