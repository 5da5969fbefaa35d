"""The corpus operators against plain Python on small tables with odd rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from churnwatch.llm import chat_transcripts, embedding_links, mixing, ngram_join, quality_classifier, quality_rules
from churnwatch.llm import sentencepiece_codec, sharding, warc
from churnwatch.llm.scratch import Scratch

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = [f"word{i}" for i in range(60)]
# Invented texts: exact and near copies, case changes, short, blank, null and repeated ones.
TEXTS = [" ".join(BASE), " ".join(BASE).upper(), " ".join(BASE[:58] + ["new"]), " ".join(BASE[:20]), "a b c", "A  b\tc", "a b d", "", None, " \n ",
         "x " * 400, "one two three four five six", "one two three four five six\nseven eight nine ten eleven twelve", " ".join(reversed(BASE))]


def _docs(spark, texts=TEXTS):
    rows = [(i, x, "s1" if i % 3 else None, "extra") for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key string")


def _shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(items, linked):
    parts = {i: i for i in items}
    for a in items:
        for b in items:
            if a < b and parts[a] != parts[b] and linked(a, b):
                low, high = sorted((parts[a], parts[b]))
                parts = {k: low if v == high else v for k, v in parts.items()}
    return parts


def test_ngram_join_matches_all_pairs(spark):
    sets = {i: _shingles(x) for i, x in enumerate(TEXTS)}
    want = _components(sets, lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.ngram_components(_docs(spark)).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}


def test_a_row_without_an_id_joins_documents(spark):
    # Each text lacks some words of the next, so only the middle one links with both others.
    rows = [(1, " ".join(BASE[:50])), (None, " ".join(BASE[5:55])), (2, " ".join(BASE[10:60]))]
    got = ngram_join.ngram_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in got} == {1}


def test_ngram_join_of_an_empty_table(spark):
    assert ngram_join.ngram_components(_docs(spark).where("false")).count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_archives_read_back_and_refer_to_the_smallest_page(spark):
    pages = spark.createDataFrame([(3, "http://a/\r\nb", "same"), (1, None, "same"), (2, "u", None), (4, "u", ""), (5, "u", "é" * 200_000)],
                                  "page_id long, url string, html string")
    scratch = Scratch(spark, "test_archives")
    got = {r["id"]: r for r in warc.read_archives(warc.write_archives(pages, f"{scratch.root}/archives", scratch)).collect()}
    assert {k: r["refers_to"] for k, r in got.items()} == {1: None, 2: None, 3: 1, 4: 2, 5: None}
    assert got[5]["payload"] == "é" * 200_000 and got[3]["payload_bytes"] == 4 and got[3]["record_type"] == "revisit"


def test_a_changed_archive_is_refused():
    import io
    member = warc.record(1, "u", b"payload", None, "1970-01-01T00:00:00Z")
    changed = zlib.compress(zlib.decompress(member, 31).replace(b"payload", b"poyload"), wbits=31)
    assert len(list(warc.read_records(io.BytesIO(member * 2), True))) == 2
    for broken in (changed, member[:-20]):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(broken), True))


def test_shards_are_equal_and_mixed(spark):
    rows = [(i, f"t{i}", "big" if i % 3 else "small") for i in range(301)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = sharding.interleaved_shards(docs, 10).collect()
    source = {i: s for i, _, s in rows}
    for shard in range(10):
        mine = [r for r in got if r["shard"] == shard]
        assert len(mine) in (30, 31) and sorted(r["slot"] for r in mine) == list(range(len(mine)))
        assert abs(Counter(source[r["doc_id"]] for r in mine)["small"] - 10) <= 1


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 40 + 1), ["a", "b", None][i % 3]) for i in range(600)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    source = {i: s for i, _, s in rows}
    for name in ("a", "b", None):
        mine = [r for r in got if source[r["doc_id"]] == name]
        assert sum(r["taken"] for r in mine) == pytest.approx(mine[0]["target"], abs=40)
        assert all(r["taken"] <= 2 * r["size"] for r in mine) and mine[0]["target"] <= 2 * mine[0]["source_size"]


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((8, 16))
    rows = [(i, [float(x) for x in centres[i % 8] + rng.standard_normal(16) * 0.2], i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 0), (204, rows[0][1], None)]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_links.embedding_components(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 201}
    linked = lambda a, b: good[a][1] == good[b][1] and good[a][0] @ good[b][0] >= 0.93
    want = _components(good, linked)
    assert {i: got[i] for i in good} == {i: (sum(linked(i, j) for j in good if j != i), want[i]) for i in good}
    assert all(got[i] == (0, i) for i in range(201, 205))


def test_embeddings_are_compared_in_blocks_when_the_graph_misses_links(spark):
    # Isolated pairs among random vectors, which one round of the graph search does not all find.
    rng = np.random.default_rng(6)
    first = rng.standard_normal((1500, 64))
    first /= np.linalg.norm(first, axis=1)[:, None]
    both = np.concatenate((first, first + rng.standard_normal(first.shape) * 0.035))
    rows = [(i, x.tolist(), 0) for i, x in enumerate(both)]
    got = embedding_links.embedding_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), rounds=1).collect()
    units = both / np.linalg.norm(both, axis=1)[:, None]
    linked = np.einsum("ij,ij->i", units[:1500], units[1500:]) >= 0.93
    assert {r["vec_id"]: r["component_id"] for r in got if r["vec_id"] >= 1500} == {
        i + 1500: i if linked[i] else i + 1500 for i in range(1500)}


def test_encoding_is_the_models_own_at_any_cut(spark):
    import sentencepiece
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = [*TEXTS, "a" * 500, "abcdefgh the" * 40, "日本語" * 90, " " * 300]
    coded = sentencepiece_codec.encode_texts(_docs(spark, texts), model_file, chunk=64)
    for r in sentencepiece_codec.decode_tokens(coded, model_file).collect():
        text = texts[r["doc_id"]]
        assert r["text"] == text and r["tokens"] == (None if text is None else model.encode(text))


def test_speakers_are_recovered_with_a_marker_left_out(spark):
    # An invented chat.
    turns = spark.createDataFrame([(c, t, ["user", "assistant"][t % 2], "hello there") for c in range(20) for t in range(6)],
                                  "conv_id long, turn long, role string, text string")
    chats = spark.createDataFrame([(1, "User: hi\n\nAssistant: hello\nmore\n\nthanks\n\nAssistant: bye"), (2, None), (3, " \n")],
                                  "conv_id long, transcript string")
    got = {r["conv_id"]: r for r in chat_transcripts.parse_transcripts(chats, chat_transcripts.learn_turns(turns)).collect()}
    assert [(t["role"], t["text"]) for t in got[1]["turns"]] == [
        ("user", "hi"), ("assistant", "hello\nmore"), ("user", "thanks"), ("assistant", "bye")]
    assert got[2]["chat"] == got[3]["chat"] == ""


def test_quality_is_learned_for_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    known = {r["doc_id"]: r["quality"] for r in labels.collect()}
    scores = [r for r in quality_classifier.score_quality(docs, labels).collect() if r["held_out"] and r["doc_id"] in known]
    assert np.mean([r["predicted"] == known[r["doc_id"]] for r in scores]) > 0.95
    held = {r["doc_id"] for r in scores}
    rules = [r for r in quality_rules.apply_quality_rules(docs, labels).collect() if r["doc_id"] in held and not r["base_failed"]]
    assert np.mean([r["kept"] == bool(known[r["doc_id"]]) for r in rules]) > 0.95


def test_trees_never_rise_against_their_direction():
    rng = np.random.default_rng(2)
    rows = rng.random((2000, 2))
    labels = (rows[:, 0] + 0.3 * np.sin(20 * rows[:, 0]) + 0.2 * rng.standard_normal(2000) < 0.5).astype(float)
    forest = quality_rules.train(rows, labels, np.array([-1, 0]))
    line = np.stack([np.linspace(0, 1, 500), np.full(500, 0.5)], 1)
    assert (np.diff(forest.score(line)) <= 1e-12).all()
    assert np.mean((forest.score(rows) > 0.5) == labels) > 0.75
