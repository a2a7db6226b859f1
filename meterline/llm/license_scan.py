"""Licence notices in documents, found with built-in functions only.

Texts are normalised to lower-case words, and every window of words is compared to licence templates by the
Dice coefficient over word bigrams: twice the bigrams in common over the sum of both counts.  So a notice is
found whatever stands before and after it, and however its lines are broken.  Three facts spare most of the work
without losing a match:

* A match must have most of a template's bigrams, so it has one of any few of them.  Texts with none of
  these are not looked at further.
* The counts of both sides can differ only so far, which bounds the size of a window.
* The best window begins and ends with a bigram of the template, as any other there only adds to its count.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence id and the wording of its usual notice.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in"
                   " compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files (the Software), to deal in the Software without restriction"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files (the Software), to deal in the Software without restriction, including"
            " without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
            " copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the"
            " following conditions:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
                " General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"
                     " provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]


def _normal(text: Column) -> Column:
    """Lower-case words with one space between them."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _once(value: Column, function: Callable[[Column], Column]) -> Column:
    """The array ``function(value)``; the array around ``value`` has it computed once, not once per use."""
    return F.flatten(F.transform(F.array(value), function))


def _bigrams(words: Column) -> Column:
    """Pairs of neighbouring words, in order."""
    return _once(words, lambda own: F.transform(F.slice(own, 1, F.greatest(F.size(own) - 1, F.lit(0))),
                                                lambda w, i: F.concat(w, F.lit(" "), F.get(own, i + 1))))


def _windows(bigrams: Column, known: list[str], longest: int) -> Column:
    """For each bigram that is ``known``, its place and the distinct bigrams from there on."""
    def windows(own: Column) -> Column:
        starts = F.array_compact(F.transform(own, lambda b, i: F.when(b.isin(known), i)))
        return F.transform(starts, lambda i: F.struct(
            i.alias("start"), F.array_distinct(F.slice(own, i + 1, F.lit(longest))).alias("bigrams")))

    return _once(bigrams, windows)


def _best_end(bigrams: Column, template: Column) -> Column:
    """The best coefficient of a window that begins with ``bigrams``, and its size."""
    own = template["bigrams"]
    shared = F.array_compact(F.transform(F.slice(bigrams, F.lit(1), template["most"]),
                                         lambda b, i: F.when(F.array_contains(own, b), i + 1)))
    return F.array_max(F.transform(shared, lambda size, i: F.struct(
        (2 * (i + 1) / (size + F.size(own))).alias("dice"), size.alias("size"))))


def _separate(windows: Column) -> Column:
    """How many of the (end, start) windows, sorted, fit beside each other."""
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(windows, none, lambda a, w: F.when(w["start"] >= a["end"], F.struct(
        (a["n"] + 1).alias("n"), w["end"].alias("end"))).otherwise(a), lambda a: a["n"])


def _template_bigrams(text: str) -> list[str]:
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def license_notices(docs: DataFrame, least_dice: float = 0.8, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """(doc_id, license, dice, passages): the licences whose notices each document carries.

    ``dice`` is the best coefficient and ``passages`` the number of separate places that match.
    Null and empty texts match nothing.
    """
    shares = least_dice / (2 - least_dice)
    templates, marks, known, longest = [], set(), set(), 0
    for name, text in notices:
        own = _template_bigrams(text)
        marks.update(sorted(own, key=len, reverse=True)[:len(own) - math.ceil(shares * len(own) - 1e-9) + 1])
        known.update(own)
        longest = max(longest, int(len(own) / shares + 1e-9))
        templates.append(F.struct(
            F.lit(name).alias("license"), F.array(*map(F.lit, own)).alias("bigrams"),
            F.lit(math.ceil(shares * len(own) - 1e-9)).alias("least"), F.lit(int(len(own) / shares + 1e-9)).alias("most")))
    mark = r"\b(" + "|".join(sorted(m.replace(" ", r"\s") for m in marks)) + r")\b"

    text = docs.select("doc_id", _normal(F.col("text").cast("string")).alias("text")).where(F.col("text").rlike(mark))
    windows = _windows(_bigrams(F.split("text", " ")), sorted(known), longest)
    passages = (text.withColumn("row", F.monotonically_increasing_id())
                .select("doc_id", "row", F.explode(windows).alias("w"))
                .select("doc_id", "row", "w.start", "w.bigrams"))
    fitting = F.filter(F.array(*templates), lambda t: F.array_contains(t["bigrams"], F.get("bigrams", F.lit(0))) & (
        F.size(F.array_intersect("bigrams", t["bigrams"])) >= t["least"]))
    found = (passages.select("doc_id", "row", "start", "bigrams", F.explode(fitting).alias("t"))
             .select("doc_id", "row", "start", "t.license", _best_end(F.col("bigrams"), F.col("t")).alias("best"))
             .where(F.col("best.dice") >= least_dice))
    return (found.groupBy("doc_id", "row", "license", "start")
            .agg(F.max("best.dice").alias("dice"), F.max(F.col("start") + F.col("best.size")).alias("end"))
            .groupBy("doc_id", "row", "license")
            .agg(F.max("dice").alias("dice"), F.sort_array(F.collect_list(F.struct("end", "start"))).alias("windows"))
            .groupBy("doc_id", "license")
            .agg(F.max("dice").alias("dice"), F.sum(_separate(F.col("windows"))).alias("passages")))
