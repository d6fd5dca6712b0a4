"""Licence signatures, target sampling and the conversation trie against plain Python versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from roadlens.llm import feature_hashing
from roadlens.llm.conversation_trie import prefix_trie
from roadlens.llm.licence_rules import RULES
from roadlens.llm.licences import find_licences, outermost, signatures
from roadlens.llm.target_sampling import draw_like_target

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def made_up_texts() -> list[str | None]:
    draw = random.Random(11)
    kinds = ["Kan", "lo", "déjà", "世界", "x9", "cc", "by", "-", "\n", "all", "rights", "reserved"]
    texts = [" ".join(draw.choices(kinds, k=draw.randint(0, 60))) for _ in range(60)]
    return [*texts, None, "", " ;\n", "z" * 900 + " tail", "lo " * 5000, texts[3]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i % 64 or None, text, "own", 7) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_words int").repartition(3)


@pytest.mark.parametrize("piece", [1 << 20, 50])
def test_runs_are_hashed_like_one_by_one(monkeypatch, piece):
    monkeypatch.setattr(feature_hashing, "PIECE", piece)
    texts, found = [t or "" for t in made_up_texts()], Counter()
    for n, owners, buckets in feature_hashing.hashed_runs(texts, 1000):
        found.update(zip([n] * len(owners), owners.tolist(), buckets.tolist()))
    expected = Counter((n, i, zlib.crc32(" ".join(w[at:at + n]).encode()) % 1000) for i, text in enumerate(texts)
                       for w in [words_of(text)] for n in (1, 2, 3) for at in range(len(w) - n + 1))
    assert found == expected


def test_draw_like_target(docs, spark):
    target = ["lo lo x9", None, "Kan lo"]
    count = lambda text: Counter(zlib.crc32(" ".join(w[at:at + n]).encode()) % 10_000 for w in [words_of(text)]
                                 for n in (1, 2, 3) for at in range(len(w) - n + 1))
    corpus, wanted = sum(map(count, made_up_texts()), Counter()), sum(map(count, target), Counter())
    rows = []
    for i, text in enumerate(made_up_texts()):
        id_, runs = i % 64 or None, count(text)
        weight = sum(n * math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 10_000)
                                                    / ((corpus[b] + 1) * (wanted.total() + 10_000))))
                     for b, n in runs.items())
        h = int(hashlib.sha256(f"42:{'' if id_ is None else id_}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([id_, len(words_of(text)), runs.total(), weight, score, None])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    for place, row in enumerate(able[:len(able) * 30 // 100], 1):
        row[5] = place
    found = draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), 30).collect()
    assert sorted(map(repr, map(list, found))) == sorted(map(repr, rows))


def test_every_keyword_occurs_in_what_its_rules_find():
    for keyword, rules in signatures(RULES).items():
        assert keyword == " ".join(words_of(keyword))
        for _, _, rule in rules:
            # Whatever optional parts and choices a rule has, its fixed words hold the keyword's first.
            assert keyword.split()[0][:4] in rule.pattern


def test_licences_in_made_up_notices(spark):
    notices = {
        1: ("Licensed under the Apache License, Version 2.0 (the \"License\")", ["apache-2.0"]),
        2: ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files", ["mit"]),
        3: ("text: CC BY-SA 4.0", ["cc-by-sa-4.0"]), 4: ("the GNU GPL v2", ["gpl-2.0"]),
        5: ("in the GNU Lesser General Public License, version 2.1", ["lgpl-2.1"]),
        6: ("a permit, a mitten, an Apache helicopter", []), 7: (None, []), 8: ("", [])}
    rows = [(i, text) for i, (text, _) in notices.items()]
    for row in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert [s["label"] for s in row["signatures"]] == notices[row["doc_id"]][1]
        assert (row["score"] > 0) == bool(row["signatures"] or row["phrases"])


def test_phrases_are_found_everywhere(docs):
    phrases = {"cc by": "x", "all rights reserved": "y", "lo lo": "z"}
    expected = []
    for i, text in enumerate(made_up_texts()):
        words = words_of(text)
        expected.append((i % 64 or None, len(words), sorted(
            (at, label) for phrase, label in phrases.items() for at in range(len(words))
            if words[at:at + len(phrase.split())] == phrase.split())))
    found = [(r["doc_id"], r["n_words"], [tuple(p) for p in r["phrases"]])
             for r in find_licences(docs, phrases=phrases).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, expected))


def test_inner_findings_give_way_to_outer_ones():
    spans = [(0, 9, "grant", 3), (2, 5, "name", 2), (4, 12, "overlap", 1), (0, 9, "again", 3), (20, 30, "vague", 1),
             (22, 25, "telling", 3)]
    assert [s[2] for s in outermost(spans)] == ["grant", "overlap", "vague", "telling"]


@pytest.mark.parametrize("block_turns", [8, 3])
def test_prefix_trie(spark, block_turns):
    # The chat turns are made up for this test.
    draw, chats = random.Random(5), {}
    for _ in range(50):
        head = chats[draw.choice(list(chats))][:draw.randint(0, 12)] if chats and draw.random() < 0.7 else []
        chats[draw.randint(0, 10**6)] = head + [(draw.choice(["user", ""]), draw.choice(["", "x", "yy"]))
                                                for _ in range(draw.randint(0, 10))]
    chats[2**60] = chats[min(chats)]
    members: dict[tuple, set[int]] = {}
    for c, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), set()).add(c)
    expected = {}
    for node, here in members.items():
        below = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in below if n}
        expected[min(here), len(node)] = (
            min(members[node[:-1]]) if node else None, len(here), sum(len(n) == len(node) + 1 for n in below),
            sum(n not in inner for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n))
    rows = [(c, i or None, role or None, text or None, "own") for c, turns in chats.items()
            for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    trie = prefix_trie(spark.createDataFrame([*rows, (None, 1, "user", "x", "own")],
                                             "conv_id long, turn long, role string, text string, depth string"),
                       spark.createDataFrame([(c,) for c in chats], "conv_id long"), block_turns=block_turns)
    assert {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in trie.nodes.collect()} == expected
    assert {r["end_conv_id"]: (r["conv_id"], r["depth"]) for r in trie.ends.collect()} == {
        c: (min(members[tuple(turns)]), len(turns)) for c, turns in chats.items()}


def test_nothing_comes_of_empty_tables(docs, spark):
    none = docs.where("doc_id < 0")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    for found in (find_licences(none), draw_like_target(none, none, 5), *prefix_trie(turns)):
        assert found.count() == 0
