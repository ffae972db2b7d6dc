"""Finding licence notices in documents.

Some phrases name a licence outright and are counted wherever their words stand in a row.
Other notices are found by template. Words that few documents contain tell most, so the
index lists, for each template's rarest words, where in the template they stand. A
document's rarest licence words are looked up there; those that stand as far apart as in
the template agree on where it would begin. If enough of them do, the template's key
phrases are looked for as well, and only with one of them is the label given. A licence has
a template for each published notice; notices that differ in the version alone are told
apart by the version named next to the licence.

Words are runs of letters, digits and non-ASCII characters, in lower case. Everything is
built-in functions; what is shuffled are the few licence words, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingscope.llm.storage import read_documents, store

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def _gpl(version: int | str, name: str = "gnu general public license") -> tuple[str, ...]:
    return f"{name} * version {version}", f"{name} * v{version}", f"version {version} of the {name}"


_LESSER, _AFFERO = "gnu lesser general public license", "gnu affero general public license"
_GPL_NOTICE = "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"
#: label, words of the notice, key phrases of which one must stand in the document; * is up to 12 words that name no version
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ("permission is hereby granted free of charge",)),
    ("apache-2", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license", ("apache license version 2",)),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", ("apache license version 2",)),
    ("gpl-3", "this work is licensed under the gnu general public license version 3", _gpl(3)),
    ("gpl-3", f"{_GPL_NOTICE} as published by the free software foundation either version 3 of the license or at your option any later version", _gpl(3)),
    ("gpl-2", "this program is free software you can redistribute it under the terms of the gnu general public license version 2", _gpl(2)),
    ("gpl-2", f"{_GPL_NOTICE} as published by the free software foundation either version 2 of the license or at your option any later version", _gpl(2)),
    ("gpl-2", f"{_GPL_NOTICE} version 2 as published by the free software foundation", _gpl(2)),
    ("lgpl-2.1", f"this library is free software you can redistribute it and or modify it under the terms of the {_LESSER} as published by the free software foundation either version 2 1 of the license or at your option any later version", _gpl("2 1", _LESSER)),
    ("lgpl-3", f"this program is free software you can redistribute it and or modify it under the terms of the {_LESSER} as published by the free software foundation either version 3 of the license or at your option any later version", _gpl(3, _LESSER)),
    ("agpl-3", f"this program is free software you can redistribute it and or modify it under the terms of the {_AFFERO} as published by the free software foundation either version 3 of the license or at your option any later version", _gpl(3, _AFFERO)),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies", ("distribute this software for any purpose with or without fee is hereby granted",)),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ("redistribution and use in source and binary forms",)),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license v 2 0", "mozilla public license version 2 0")),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", ("creative commons attribution noncommercial",)),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", tuple(f"creative commons attribution {version} 0" for version in (4, 3, 2))),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", ("creative commons attribution sharealike", "creative commons attribution share alike")),
    ("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
)
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
GAP = r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+"
RARE_WORDS = 6
LEAST_SHARE = 0.6


def _pattern(*phrases: str) -> str:
    """The phrases' words in a row, in any case of A to Z; ``*`` stands for up to 12 words that name no version."""
    between = f"(?:(?!(?i:version|v[0-9])){WORD}++{GAP}){{0,12}}"
    either = "|".join(GAP.join(f"(?i:{word})" for word in phrase.split()).replace(f"(?i:*){GAP}", between) for phrase in phrases)
    return f"(?<!{WORD})(?:{either})(?!{WORD})"


def _words_in(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{WORD}+"))


def _vocabulary(templates: tuple[tuple[str, str, tuple[str, ...]], ...], phrases: dict[str, str]) -> list[str]:
    texts = [*phrases, *(part for _, words, keys in templates for part in (words, *keys))]
    return sorted({word for text in texts for word in text.split()} - {"*"})


def scan_words(documents: DataFrame, templates=TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Per row its words' number, the licence words it holds, and the places of the phrases.

    Texts are split once. Patterns run only on texts that hold all words of a phrase.
    ``_text`` is a hash of the text; with the id it names the document.
    """
    text, every = F.col("text"), _pattern(*phrases)
    known = F.array(*map(F.lit, _vocabulary(templates, phrases)))
    split = documents.select("doc_id", "text", F.array_remove(F.split(F.lower("text"), GAP), "").alias("words"))
    held = split.select("doc_id", "text", F.size("words").cast("long").alias("n_words"), F.array_intersect("words", known).alias("present"))

    def may_hold(phrase: str) -> Column:
        return F.size(F.array_except(F.array(*map(F.lit, phrase.split())), F.col("present"))) == 0

    places = [F.when(may_hold(phrase), F.regexp_count(text, F.lit(_pattern(phrase)))).otherwise(0) for phrase in phrases]
    counted = held.select("*", F.array(*places).alias("places"))
    labels = F.array_compact(F.array(*(F.when(F.get("places", number) > 0, label) for number, label in enumerate(phrases.values()))))
    n_base = F.aggregate("places", F.lit(0), lambda total, n: total + n)
    return counted.select(
        "doc_id",
        F.xxhash64("text").alias("_text"),
        "n_words",
        "present",
        n_base.cast("long").alias("n_base"),
        F.when(n_base > 0, _words_in(F.regexp_extract(text, f"(?s)^(.*?){every}", 1))).cast("long").alias("first_word"),
        F.when(n_base > 0, _words_in(F.regexp_extract(text, f"(?s)^(.*){every}", 1))).cast("long").alias("last_word"),
        labels.alias("base"),
    )


def _template_words(spark: SparkSession, templates: tuple[tuple[str, str, tuple[str, ...]], ...]) -> DataFrame:
    """``(template, word, at)``, a row per word of every template."""
    texts = F.array(*(F.lit(words) for _, words, _ in templates))
    listed = spark.range(1).select(F.posexplode(texts).alias("template", "words"))
    return listed.select("template", F.posexplode(F.split("words", " ")).alias("at", "word"))


def rare_word_index(scanned: DataFrame, templates: tuple[tuple[str, str, tuple[str, ...]], ...] = TEMPLATES, rare_words: int = RARE_WORDS) -> DataFrame:
    """``(template, word, at, idf)`` for the ``rare_words`` rarest words of each template.

    Document frequencies are counted over all rows of ``scanned``. The index is as large as
    the templates.
    """
    words = _template_words(scanned.sparkSession, templates)
    seen = scanned.select(F.explode("present").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    total = scanned.agg(F.count("*").alias("total"))
    scored = words.join(F.broadcast(seen), "word", "left").crossJoin(total)
    scored = scored.withColumn("idf", F.log((F.col("total") + 1) / (F.coalesce("n", F.lit(0)) + 1)) + 1e-6)
    order = Window.partitionBy("template").orderBy(F.desc("idf"), "at")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rare_words)
    return store(ranked.select("template", "word", "at", "idf"), "licence-word-index")


def template_labels(documents: DataFrame, scanned: DataFrame, templates: tuple[tuple[str, str, tuple[str, ...]], ...] = TEMPLATES, least_share: float = LEAST_SHARE) -> DataFrame:
    """``(doc_id, _text, found, score)`` for documents that hold a notice.

    ``score`` is the share of a template's rare words, weighted by rarity, found in place.
    """
    index = rare_word_index(scanned, templates)
    rare = sorted({row["word"] for row in index.select("word").distinct().collect()})  # as many as the templates have
    holders = store(
        scanned.where(F.arrays_overlap("present", F.array(*map(F.lit, rare)))).select(F.col("doc_id").alias("_id"), F.col("_text").alias("_held")).distinct(),
        "licence-word-holders",
    )
    keys = F.array(*(F.when(F.col("text").rlike(_pattern(*phrases)), F.lit(number)) for number, (_, _, phrases) in enumerate(templates)))
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    same = documents.doc_id.eqNullSafe(F.col("_id")) & (F.xxhash64(documents.text) == F.col("_held"))
    hopeful = documents.join(holders, same, "left_semi").select(
        "doc_id", F.xxhash64("text").alias("_text"), F.array_compact(keys).alias("keys"),
        F.array_remove(F.split(lowered, GAP), "").alias("words"),
    )
    places = hopeful.select("doc_id", "_text", "keys", F.posexplode("words").alias("place", "word")).where(F.col("word").isin(rare))
    postings = places.join(F.broadcast(index), "word").select(
        "doc_id", "_text", "keys", "template", "at", "idf", (F.col("place") - F.col("at")).alias("begin")
    )
    aligned = postings.distinct().groupBy("doc_id", "_text", "template", "begin").agg(F.sum("idf").alias("weight"), F.first("keys").alias("keys"))
    full = index.groupBy("template").agg(F.sum("idf").alias("full"))
    labels = F.array(*(F.lit(label) for label, _, _ in templates))
    agreed = aligned.join(F.broadcast(full), "template").withColumn("share", F.least(F.col("weight") / F.col("full"), F.lit(1.0)))
    verified = agreed.where((F.col("share") >= least_share) & F.array_contains("keys", F.col("template")))
    return verified.groupBy("doc_id", "_text").agg(
        F.collect_set(F.get(labels, F.col("template"))).alias("found"), F.max("share").alias("score")
    )


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licence labels per row of ``documents (doc_id, text)``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the outright
    phrases; ``labels`` adds those found by template. ``score`` is 1 for an outright phrase,
    else the best template's share of rare words, 0 without a label. Null and empty texts
    have no words and no labels. Repeated rows get equal results, other columns are ignored,
    and an empty table gives an empty result.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    places = store(scan_words(texts), "licence-words")
    found = store(template_labels(texts, places), "licence-labels")
    found = found.select(F.col("doc_id").alias("_id"), F.col("_text").alias("_found_text"), "found", "score")
    same = places.doc_id.eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_found_text"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return places.join(found, same, "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        joined(F.col("base")).alias("base_labels"),
        joined(F.concat("base", F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"),
    )


def run_scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of all documents."""
    return scan_licenses(read_documents(spark, data_dir))
