"""Corpus operations on small made-up rows, compared with brute force or exact round trips."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from daymon.llm import encoding, languages, licences, mixing, near_duplicates, neighbours, quality, repeated_passages, toxicity
from daymon.llm import token_counts as counting
from daymon.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, fp int, size string"
WORDS = "river stone cloud window garden letter market bridge winter silver people morning village yellow doctor".split()
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def prose(seed, words=120):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(90)) for _ in range(words))


def documents(spark, texts):
    """Documents with extra columns whose names clash with those used inside the operations."""
    return spark.createDataFrame([(i, t, "en", "s", 0, "x", 1, "y") for i, t in texts], DOCS)


def odd_documents(spark):
    long_text = prose(1, 30_000)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "no id here"), (None, None), (5, long_text), (6, long_text), (7, "x" * 50_000)]
    return documents(spark, rows)


@pytest.mark.parametrize("some", [odd_documents, lambda spark: documents(spark, [])])
def test_odd_and_missing_rows_have_defined_results(spark, some):
    docs = some(spark)
    n = docs.count()
    assert near_duplicates.near_duplicate_groups(docs).count() == n
    assert near_duplicates.keep_one_per_group(docs).columns == docs.columns
    assert repeated_passages.remove_repeated_passages(docs, length_col="n_chars").count() == n
    assert mixing.mix(docs).columns == docs.columns
    assert counting.token_counts(docs, MODEL).count() == n
    assert encoding.encode(docs, MODEL).filter("text is null").filter("ids is not null").count() == 0
    assert quality.judge(docs).count() == n
    model = languages.fit(docs)
    assert docs.select(languages.language(F.col("text"), model)).count() == n
    assert docs.select(toxicity.toxicity(F.col("text"), toxicity.Grammar()).alias("s")).filter("s between 0 and 1").count() == n
    assert licences.file_licences(docs.withColumn("path", F.concat(F.lit("a/b/"), "doc_id"))).count() == docs.filter("doc_id is not null").select("doc_id").distinct().count()


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The Cat sat\ton the cat SAT on É"
    words = "the cat sat on the cat sat on É".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert near_duplicates.fingerprint(text) % 2**64 == expected
    assert near_duplicates.fingerprint(None) == near_duplicates.fingerprint(" ") == 0


@pytest.mark.parametrize("limit", [near_duplicates.POSTING_LIMIT, 2])
def test_links_join_the_same_groups_as_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(near_duplicates, "POSTING_LIMIT", limit)
    pick = random.Random(3)
    prints = {pick.getrandbits(64) for _ in range(60)}
    for value in list(prints):
        for _ in range(pick.randrange(5)):
            value ^= 1 << pick.randrange(64)
            prints.add(value)
    prints = sorted(prints)
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    rows = [(p - 2**64 if p >> 63 else p, i) for i, p in enumerate(prints)]
    links = near_duplicates.fingerprint_links(spark.createDataFrame(rows, "fp long, id long"))
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == group


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (60, 60)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 50: 50, 51: 50}


def test_copied_passage_is_found_wherever_it_stands_and_kept_once(spark):
    passage = prose(7, 60)
    docs = documents(spark, [(1, f"{prose(1)} {passage} {prose(2)}"), (2, f"a {passage}\n{prose(3)}"), (3, prose(4))])
    spans = repeated_passages.repeated_passages(docs).collect()
    assert [(r["doc_id"], r["first_doc_id"]) for r in spans] == [(2, 1)]
    texts = {r["doc_id"]: r["text"] for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert texts[1] == docs.filter("doc_id = 1").head()["text"] and texts[3] == prose(4)
    assert prose(3) in texts[2] and len(texts[2].split()) < 121 + 60 - 24


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (1 + i % 9), "en", None if i % 5 == 0 else f"s{i % 5}", 0, "x", 1, "y") for i in range(4000)]
    plan = mixing.mixing_plan(spark.createDataFrame(rows, DOCS)).select("doc.source", "size", "source_size", "target", "copies").collect()
    targets = {r["source"]: r["target"] for r in plan}
    taken = Counter()
    for r in plan:
        taken[r["source"]] += r["size"] * r["copies"]
        assert r["copies"] <= 2 and r["target"] <= 2 * r["source_size"]
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in plan))
    assert all(taken[s] == pytest.approx(t, rel=0.1) for s, t in targets.items())


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_pieces_equal_the_tokenizers_own(spark, tmp_dir, kind):
    proto = sentencepiece_model_pb2.ModelProto.FromString(open(MODEL, "rb").read())
    if kind == "unigram":
        # The same vocabulary with scores that fall with the rank, read as a unigram model.
        proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
        for rank, piece in enumerate(proto.pieces):
            piece.score = -math.log(rank + 2) - rank * 1e-4
    path = os.path.join(tmp_dir, "model")
    with open(path, "wb") as out:
        out.write(proto.SerializeToString())
    tokenizer = SentencePieceProcessor(model_file=path)
    texts = ["", " ", "  two  blanks\n\tand a tab ", "naïve café 日本語 😀😀 ಠ_ಠ", "a" * 700, "=-=" * 200, prose(5), "The quick brown fox, 1234567."]
    ids = encoding.encode(counting.token_counts(documents(spark, enumerate(texts)), path), path)
    for r in encoding.decode(ids, path, text_col="back").collect():
        assert r["ids"] == tokenizer.encode(r["text"]) and r["n_tokens"] == len(r["ids"]) and r["back"] == r["text"]


def test_long_texts_are_encoded_in_blocks_as_in_one():
    pieces = encoding.load(open(MODEL, "rb").read())
    text = "internationalisation" * 40
    whole = [i for ids in encoding.stream_ids(pieces, [text]) for i in ids]
    assert [i for ids in encoding.stream_ids(pieces, text) for i in ids] == whole


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 48))
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3, vectors[3].tolist()), (700, None), (701, [0.0] * 48), (702, [math.nan] * 48), (703, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(table, F.col("id") % 20 == 0, k=5).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = r["id"]
    hits = 0
    for q in range(0, 600, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        hits += len(set(np.lexsort((range(600), -scores))[:5]) & set(found[q].values()))
    assert len(found) == 30 and hits >= 0.97 * 150
    assert [found[0][n] for n in range(1, 6)] == [100, 101, 102, 103, 104]
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_quality_counts_equal_brute_force(spark):
    texts = [prose(1, 40), "a b c d e " * 3 + "f", "x y\nx y\n\n \nz|#", "a a a a a a a", "one two", " ".join([prose(2, 30), prose(3, 9), prose(2, 30)])]
    for r in quality.measures(documents(spark, enumerate(texts))).collect():
        words = texts[r["id"]].split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        lines = [line for line in texts[r["id"]].split("\n") if line.split()]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in texts[r["id"]]), len(lines) - len(set(lines)), len(repeated))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected


def test_clauses_weigh_by_their_context():
    scanner = toxicity.Scanner(toxicity.Grammar())
    weight = lambda text: scanner.features(text)[0]
    # Made-up sentences for the test.
    assert weight("you are an idiot") > weight("what an idiot") > weight('he said "what an idiot"') > weight("not an idiot") > 0
    assert weight("i will hurt you") > 0 == weight("it does not hurt") == weight("a fine day")


def test_copies_of_a_toxic_text_teach_nothing_more(spark):
    # Invented insults, made up for the test.
    toxic = [f"{prose(n, 20)} you {insult}" for n, insult in enumerate(["grobnak", "snivelork", "fustwid"] * 20)]
    toxic += [f"please bring a violet umbrella you {insult}" for insult in ("grobnak", "snivelork", "fustwid")]
    rows = [(t, 1) for t in toxic] + [(prose(n, 20), 0) for n in range(1000, 1400)]
    fit = lambda rows: toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    once = fit(rows)
    assert any(s.startswith("grob") for s in once.stems)
    for text in toxic[-3:]:
        copied = fit(rows + [(text, 1)] * 250)
        assert copied.stems == once.stems
        assert copied.curve == pytest.approx(once.curve)


def test_copies_of_a_text_leave_its_language_as_it_is(spark):
    rows = [(prose(n, 20), "en") for n in range(20)] + [(prose(n, 20)[::-1], "xx") for n in range(20)]
    once, copied = (languages.fit(spark.createDataFrame(rows + rows[:1] * more, "text string, lang string")) for more in (0, 200))
    assert np.allclose(once.idf, copied.idf)
    assert np.allclose(once.centroids, copied.centroids)


@pytest.mark.parametrize("job,truth,least", [("toxicity", "toxic", 0.9), ("language", "lang", 0.97)])
def test_held_out_accuracy(spark, data_root, job, truth, least):
    from daymon.llm import jobs

    folder = os.path.join(data_root, "sf0.1")
    if job == "toxicity":
        labels = spark.read.parquet(f"{folder}/labels.parquet")
        found = jobs.toxicity_scores(spark, folder).join(labels, "doc_id").filter("held_out").select("predicted", truth)
    else:
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
        found = jobs.document_languages(spark, folder).join(docs, "doc_id").filter("held_out and lang is not null").select("lang_pred", truth)
    rows = found.collect()
    assert sum(a == b for a, b in rows) >= least * len(rows)


def test_licences_are_stated_or_inherited_from_the_nearest_directory(spark):
    header = "# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in compliance with the License.\n"
    files = {
        "LICENSE": "Released under the MIT License.", "lib/COPYING": "This work is licensed under the GNU General Public License, version 3.",
        "a.py": "x = 1", "lib/b.py": "y = 2", "lib/deep/er/c.py": None, "lib/d.py": header + "z = 3",
    }
    found = {r["path"]: (r["licence"], r["stated_in"]) for r in licences.file_licences(spark.createDataFrame(list(files.items()), "path string, text string")).collect()}
    assert found["a.py"] == ("MIT", "LICENSE")
    assert found["lib/b.py"] == found["lib/deep/er/c.py"] == ("GPL-3.0", "lib/COPYING")
    assert found["lib/d.py"] == ("Apache-2.0", "lib/d.py")


def test_notices_in_other_words_are_close_enough(spark):
    files = spark.createDataFrame([("a", "This project is released under the MIT License."), ("b", "mit")], "path string, text string")
    assert [(r["path"], r["licence"]) for r in licences.stated_licences(files).collect()] == [("a", "MIT")]


def test_standard_headers_and_licence_files_are_recognised(spark):
    gnu = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.\n\nThis program is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY."
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    )
    texts = [
        ("GPL-3.0", gnu.format("")), ("AGPL-3.0", gnu.format("Affero ")),
        ("GPL-3.0", "# x.py - a tool\n#\n# " + gnu.format("").replace("\n", "\n# ") + "\nx = 1"),
        ("GPL-3.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007"),
        ("MIT", "Licensed under the MIT License."), ("MIT", "This project is released under the MIT License."), ("MIT", mit),
        ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
        (None, "mit"), (None, "See the license for details."), (None, "This work is licensed under the\nterms below."), (None, "Version 2.0"),
    ]
    files = spark.createDataFrame([(f"{n}/a", text) for n, (_, text) in enumerate(texts)], "path string, text string")
    found = {r["path"]: r["licence"] for r in licences.file_licences(files).collect()}
    assert [found[f"{n}/a"] for n in range(len(texts))] == [licence for licence, _ in texts]


def test_the_third_clause_tells_the_bsd_licences_apart(spark):
    opening = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"
    clauses = [
        "1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the following disclaimer.",
        "2. Redistributions in binary form must reproduce the above copyright notice,\n   this list of conditions and the following disclaimer in the documentation\n   and/or other materials provided with the distribution.",
        "3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from\n   this software without specific prior written permission.",
    ]
    texts = {
        f"{n}-{kind}": gap.join(["Copyright (c) 2024, Example", opening, *clauses[:n], "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""])
        for n in (2, 3) for kind, gap in (("apart", "\n\n"), ("together", "\n"))
    }
    texts |= {f"{n}-in-lines": "\n".join(part.replace("\n  ", "").replace("\n", " ") for part in (opening, *clauses[:n])) for n in (2, 3)}
    found = licences.stated_licences(spark.createDataFrame(list(texts.items()), "path string, text string")).collect()
    assert {r["path"]: r["licence"] for r in found} == {path: f"BSD-{path[0]}-Clause" for path in texts}
