"""Licence texts in documents, found by voting on diagonals.

Every run of ``K`` words of a document is joined to the same run in the templates. A copy
of a template shows up as many hits with one difference between document and template
position: a diagonal. Hits are counted per diagonal; neighbouring diagonals, which an
inserted or missing word splits, are merged into spans; and a span counts if it holds
enough of the template's words. Short phrases must be there whole. Licences share much of
their wording, so of finds that overlap only the fullest gives its label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskspark.llm import text

K = 3
# Diagonals this close, in words, may be one span.
SHIFT = 4
# Share of a notice's word runs that a span must hold.
COVERAGE = 0.6

# Phrases that name a licence.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening notices of common licences, and their later paragraphs.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this work is licensed under a creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "mit",
    "in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software": "mit",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software": "mit",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software": "unlicense",
    "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary for any purpose commercial or non commercial and by any means": "unlicense",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd",
    "this software is provided by the copyright holders and contributors as is and any express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed": "bsd",
    "in no event shall the copyright holder or contributors be liable for any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use data or profits or business interruption however caused and on any theory of liability": "bsd",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied": "apache-2",
    "see the license for the specific language governing permissions and limitations under the license": "apache-2",
    "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose see the gnu general public license for more details": "gpl",
    "this library is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose see the gnu lesser general public license for more details": "lgpl",
    "you should have received a copy of the gnu general public license along with this program": "gpl",
    "you should have received a copy of the gnu lesser general public license along with this library": "lgpl",
    "if a copy of the mpl was not distributed with this file you can obtain one at": "mpl",
    "provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "the software is provided as is and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness": "isc",
    "in no event shall the author be liable for any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other tortious action": "isc",
    "you must give appropriate credit provide a link to the license and indicate if changes were made": "cc-by",
}


def templates() -> list[tuple[int, int, int, int, str, bool]]:
    """A row per word run: (gram, template, position, runs in the template, label, phrase)."""
    rows = []
    for n, (line, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        grams = text.signed(text.grams(text.words(pa.array([line]), text.ALNUM).hashes, K)).tolist()
        rows += [(g, n, i, len(grams), label, line in PHRASES) for i, g in enumerate(grams)]
    return rows


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document one row with its word count, and one for each run of K words."""
    for whole in batches:
        for batch in text.slices(whole):
            w = text.words(batch.column("text"), text.ALNUM)
            n = np.diff(w.first)
            row = np.repeat(np.arange(len(n)), n)
            at = np.arange(len(row)) - w.first[row]
            grams = text.grams(w.hashes, K)
            inside = np.flatnonzero(at[: len(grams)] <= n[row[: len(grams)]] - K)
            take = pa.array(np.concatenate([np.arange(len(n)), row[inside]]))
            none = pa.nulls(len(n), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").take(take),
                    pa.concat_arrays([batch.column("doc_id"), pa.nulls(len(inside), pa.int64())]),
                    pa.concat_arrays([pa.array(n, pa.int64()), pa.nulls(len(inside), pa.int64())]),
                    pa.concat_arrays([none, pa.array(at[inside], pa.int64())]),
                    pa.concat_arrays([none, pa.array(text.signed(grams[inside]))]),
                ],
                names=["row", "doc_id", "n_words", "at", "gram"],
            )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Columns doc_id, text -> a row per input row: doc_id, n_words, n_base (places of a
    phrase), first_word and last_word (their smallest and largest start, else null),
    base_labels (of phrases), labels (of notices too), score (best share of a template
    found, 0 to 1), and spans (label, first_word, last_word, share of every find of a
    notice).

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased.
    Null and empty texts have no words and no labels. Other columns are not read.
    """
    docs = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")
    )
    grams = docs.mapInArrow(_grams, "row bigint, doc_id bigint, n_words bigint, at bigint, gram bigint")
    known = docs.sparkSession.createDataFrame(templates(), "gram bigint, template int, position int, runs int, label string, phrase boolean")
    # A few hundred rows, fixed by the tables above.
    hits = grams.join(F.broadcast(known), "gram", "left").filter("n_words is not null or template is not null")

    diagonal = F.col("at") - F.col("position")
    lines = hits.groupBy("row", "template", diagonal.alias("diagonal")).agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_words").alias("n_words"),
        F.max("runs").alias("runs"),
        F.max("label").alias("label"),
        F.max("phrase").alias("phrase"),
        F.count("template").alias("votes"),
        F.collect_set("position").alias("positions"),
        F.max("at").alias("last"),
    )
    near = Window.partitionBy("row", "template").orderBy("diagonal")
    # A phrase stands whole on one diagonal; only notices may be split over several.
    apart = F.coalesce(F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(near) > SHIFT), F.lit(True))
    lines = lines.withColumn("span", F.sum(apart.cast("int")).over(near))
    spans = lines.groupBy("row", "template", "span").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_words").alias("n_words"),
        F.max("label").alias("label"),
        F.max("phrase").alias("phrase"),
        (F.size(F.array_distinct(F.flatten(F.collect_list("positions")))) / F.max("runs")).alias("share"),
        F.min("diagonal").alias("first"),
        F.max("last").alias("last"),
        F.max("runs").alias("runs"),
    )
    base = F.col("phrase") & (F.col("share") == 1)
    notice = ~F.col("phrase") & (F.col("share") >= COVERAGE)
    first, last = F.greatest("first", F.lit(0)).alias("first_word"), (F.col("last") + K - 1).alias("last_word")

    def fullest(find: Column) -> Column:
        def beats(other: Column) -> Column:
            overlap = (other["first_word"] <= find["last_word"]) & (find["first_word"] <= other["last_word"])
            fuller = (other["share"] > find["share"]) | (other["share"] == find["share"]) & (other["runs"] > find["runs"])
            return (other["label"] != find["label"]) & overlap & fuller

        return ~F.exists("finds", beats)

    rows = spans.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_words").alias("n_words"),
        F.count(F.when(base, True)).alias("n_base"),
        F.min(F.when(base, F.col("first"))).alias("first_word"),
        F.max(F.when(base, F.col("first"))).alias("last_word"),
        F.array_sort(F.collect_set(F.when(base, F.col("label")))).alias("named"),
        F.coalesce(F.max(F.when(base | notice, F.col("share"))), F.lit(0.0)).alias("score"),
        F.collect_list(F.when(notice, F.struct("label", first, last, "share", "runs"))).alias("finds"),
    )
    kept = F.filter("finds", fullest)
    return rows.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("named", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("named", F.transform(kept, lambda x: x["label"]))), ",").alias("labels"),
        "score",
        F.transform(kept, lambda x: x.dropFields("runs")).alias("spans"),
    )
