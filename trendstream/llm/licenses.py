"""License notices in documents, found by conditional compression.

A sentence that speaks of licensing is compressed on its own and with each known notice that shares
its words as a raw dictionary.  The more bytes a notice saves, the likelier it is the source of the wording.  In that order, a word
comparison confirms the first that fits, so that notices that differ in a version or a clause are told apart.
What a notice leaves of its sentence is searched again, as one sentence can name several licenses.
"""

from __future__ import annotations

import difflib
import re
from collections import Counter
from collections.abc import Mapping
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.sources.tables import read_table

#: Usual wordings of license notices, by SPDX identifier where there is one.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
        "file except in compliance with the License."],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "BSD": [
        "Licensed under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License, or (at your option) any later version."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC0-1.0": [
        "Released under CC0 1.0.", "Dedicated to the public domain under CC0 1.0.",
        "Creative Commons Legal Code CC0 1.0 Universal"],
    "Unlicense": [
        "Released under the Unlicense.",
        "This is free and unencumbered software released into the public domain."],
    "Zlib": [
        "Licensed under the zlib License.",
        "Permission is granted to anyone to use this software for any purpose, including commercial "
        "applications, and to alter it and redistribute it freely, subject to the following "
        "restrictions:"],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0.",
        "Boost Software License - Version 1.0 - August 17th, 2003"],
    "All-rights-reserved": ["All rights reserved."],
}


def _add_versions() -> None:
    """Licenses whose notices differ in a name and a version only, and the titles of full texts."""
    for name, spdx, short, versions in (
            ("GNU General Public License", "GPL", "GNU GPL",
             {"2": "June 1991", "3": "29 June 2007"}),
            ("GNU Lesser General Public License", "LGPL", "GNU LGPL",
             {"2.1": "February 1999", "3": "29 June 2007"}),
            ("GNU Affero General Public License", "AGPL", "GNU AGPL", {"3": "19 November 2007"}),
            ("Apache License", "Apache", "Apache", {"2.0": "January 2004"}),
            ("Mozilla Public License", "MPL", "MPL", {"1.1": "", "2.0": ""}),
            ("Eclipse Public License", "EPL", "EPL", {"1.0": "", "2.0": ""})):
        for version, date in versions.items():
            texts = NOTICES.setdefault(f"{spdx}-{version if '.' in version else version + '.0'}", [])
            texts += [f"Licensed under the {name}, version {version}.",
                      f"Licensed under the {name} v{version}.",
                      f"Licensed under the {short} v{version}.", f"Licensed under {spdx}-{version}.",
                      f"{name} Version {version}, {date}" if date else f"{name} Version {version} 1. Definitions"]
            if spdx in ("LGPL", "AGPL"):
                what = "library" if version == "2.1" else "program"
                texts.append(
                    f"This {what} is free software: you can redistribute it and/or modify it under the "
                    f"terms of the {name} as published by the Free Software Foundation, either version "
                    f"{version} of the License, or (at your option) any later version.")
    parts = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        full = "-".join(parts[part] for part in kind.split("-"))
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            scope = {"3.0": " Unported", "4.0": " International"}.get(version, " Generic")
            NOTICES[f"CC-{kind}-{version}"] = [
                f"Licensed under CC {kind} {version}.",
                f"Licensed under a Creative Commons {full} {version} License.",
                f"Licensed under a Creative Commons {full} {version}{scope} License.",
                f"This work is licensed under a Creative Commons {full} {version}{scope} License.",
                f"Creative Commons {full} {version}{scope} Public License"]
    for name in [n for n in NOTICES if n != "All-rights-reserved"]:
        NOTICES[name] += [f"SPDX-License-Identifier: {name}", f"{name} licensed."]
        if "GPL" in name:
            NOTICES[name] += [f"SPDX-License-Identifier: {name}-only",
                              f"SPDX-License-Identifier: {name}-or-later"]
    NOTICES["BSD"] += [f"SPDX-License-Identifier: BSD-{n}-Clause" for n in (2, 3)]


_add_versions()

# Text without sentence ends is compared in stretches of this many characters, each half over the next; a
# notice is shorter than half of one.
STRETCH = 2000

CUES = ("licens", "licenc", "permission", "redistribut", "copyright", "free software",
        "public domain", "under cc", "rights reserved", "under the gnu", "under gpl", "under lgpl",
        "under agpl", "under apache", "under mpl", "under epl")
_CUE = re.compile("|".join(CUES), re.IGNORECASE)
_END = re.compile(r"[.!?:;][\"')]*(?=\s|\Z)|\n\s*\n")
_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
# What joins a further license to a notice, and the words that it leaves out.
_JOINT = re.compile(r"[\s,;/&+\"')]*(?:\b(?:and/or|or|and|as well as)\b\s*)?(?:under\s+)?", re.IGNORECASE)
_LEAD = "Licensed under "
# Verbs that say the same in a notice.
_SAME = dict.fromkeys("released distributed published available provided offered".split(), "licensed")


def _words(text: str) -> list[str]:
    return [_SAME.get(w, w) for w in _WORD.findall(text.lower())]


_FOUND = "license string, start int, end int, reduction double, differences array<string>"


def sentences_with_cues(text: str) -> list[tuple[int, int]]:
    """Ranges of the sentences that have a cue; wrapped lines belong to one sentence."""
    ranges, start = [], 0
    cue = _CUE.search(text)
    for stop in _END.finditer(text):
        if cue is None:
            return ranges
        if cue.start() < stop.start():
            if stop[0][0] in ":;" or re.search(r"\bv\.\Z", text[max(0, stop.end() - 3):stop.end()]):
                if not re.match(r"\s*\n", text[stop.end():stop.end() + 2]):
                    continue  # the sentence goes on
            ranges.append((start, stop.end()))
            cue = _CUE.search(text, stop.end())
        start = stop.end()
    if cue is not None:
        ranges.append((start, len(text)))
    return ranges


_OPTIONS = {"level": 19, "write_content_size": False, "write_checksum": False, "write_dict_id": False}


class Scanner:
    """Compares sentences with a set of notices."""

    def __init__(self, notices: Mapping[str, list[str]], most_different: float):
        self.plain = zstandard.ZstdCompressor(**_OPTIONS)
        self.known = [(name, words, Counter(words), text) for name, texts in notices.items()
                      for text in texts if (words := _words(text))]
        self.most_different = most_different
        self.packer = lru_cache(None)(self._packer)
        self.best = lru_cache(10_000)(self._best)

    def _packer(self, text: str) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(
            text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT), **_OPTIONS)

    def _best(self, sentence: str) -> tuple[str, float, tuple[str, ...], int, int] | None:
        """Notice, share of bytes saved, differing words, and the range of the wording."""
        spots = list(_WORD.finditer(sentence))
        own = [_SAME.get(w, w) for w in (m[0].lower() for m in spots)]
        counts = Counter(own)
        # Notices with more words that the sentence lacks cannot be confirmed.
        near = [(name, words, text) for name, words, needed, text in self.known
                if sum(max(0, n - counts[w]) for w, n in needed.items())
                <= self.most_different * len(words)]
        if not near:
            return None
        data = sentence.encode()
        alone = len(self.plain.compress(data))
        ranked = sorted(((1 - len(self.packer(text).compress(data)) / alone, name, words)
                         for name, words, text in near), key=lambda x: (-x[0], x[1]))
        for saved, name, words in ranked:
            if saved <= 0:
                break
            same = difflib.SequenceMatcher(None, own, words, autojunk=False).get_matching_blocks()
            same = [m for m in same if m.size]
            if not same:
                continue
            low, high = same[0].a, same[-1].a + same[-1].size
            steps = difflib.SequenceMatcher(None, own[low:high], words, autojunk=False).get_opcodes()
            lost = [w for op, _, _, a, b in steps if op != "equal" for w in words[a:b]]
            new = [w for op, a, b, _, _ in steps if op != "equal" for w in own[low:high][a:b]]
            if max(len(lost), len(new)) <= self.most_different * len(words) \
                    and not any(c.isdigit() for w in lost + new for c in w):
                differences = (*[f"-{w}" for w in lost], *[f"+{w}" for w in new])
                return name, saved, differences, spots[low].start(), spots[high - 1].end()
        return None

    def _notices(self, text: str, start: int, end: int) -> list[dict]:
        """All notices in a part of a text: the best one, then those before and after it."""
        parts, found = [(start, end, False)], []
        while parts:
            start, end, goes_on = parts.pop()
            best = None
            if goes_on:  # "... or the Apache License" leaves out the verb
                name_at = _JOINT.match(text, start, end).end()
                best = self.best(_LEAD + text[name_at:end])
                if best and best[3] == 0 and best[4] > len(_LEAD):
                    best = (*best[:3], name_at - start, name_at - start + best[4] - len(_LEAD))
                else:
                    best = None
            best = best or self.best(text[start:end])
            if best:
                name, saved, words, low, high = best
                found.append({"license": name, "start": start + low, "end": start + high,
                              "reduction": saved, "differences": list(words)})
                parts += [(start, start + low, False), (start + high, end, True)]
            elif "\n" in text[start:end].strip():
                parts += [(start + m.start(), start + m.end(), False)
                          for m in re.finditer(r"[^\n]+", text[start:end]) if _CUE.search(m[0])]
        return sorted(found, key=lambda x: x["start"])

    def scan(self, text: str) -> list[dict]:
        found: list[dict] = []
        for start, end in sentences_with_cues(text):
            for low in range(start, max(start + 1, end - STRETCH // 2), STRETCH // 2):
                high = min(end, low + STRETCH)
                if end - start > STRETCH and not _CUE.search(text, low, high):
                    continue
                found += [x for x in self._notices(text, low, high)
                          if not found or x["start"] >= found[-1]["end"]]
        return found


def license_notices(docs: DataFrame, notices: Mapping[str, list[str]] | None = None,
                    most_different: float = 0.1) -> DataFrame:
    """``doc_id, license, start, end, reduction, differences``: a row per notice found.

    ``start`` and ``end`` are character positions of the wording in ``text``.  ``reduction`` is the
    share of compressed bytes that the known notice saves.  ``differences`` lists the words missing
    (``-``) or new (``+``); at most ``most_different`` of the notice's words may differ, and no numbers.

    Null and empty texts have no notices.  Repeated rows are reported each.
    """
    notices = dict(notices or NOTICES)

    def run(batches):
        scanner = Scanner(notices, most_different)
        for batch in batches:
            found = [scanner.scan(text.as_py()) for text in batch.column("text")]
            kind = pa.list_(pa.struct([
                ("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                ("reduction", pa.float64()), ("differences", pa.list_(pa.string()))]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)],
                                             ["doc_id", "found"])

    lower = F.lower("text")
    cue = F.lit(False)
    for word in CUES:
        cue = cue | F.contains(lower, F.lit(word))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text").filter(cue)
            .mapInArrow(run, f"doc_id {kind}, found array<struct<" + ",".join(
                ":".join(c.split(" ", 1)) for c in _FOUND.split(", ")) + ">>")
            .select("doc_id", F.inline("found")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in the documents."""
    return license_notices(read_table(spark, data_dir, "documents"))
