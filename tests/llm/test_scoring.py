"""Scores, votes, mixes, page text, licences and quotes on small tables with known answers."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shopflow.llm import html_text, licences, mixing, quality_model, quality_votes, quotes, toxicity
from tests.llm.rows import ODD, documents, empty, prose

LABELS = "doc_id long, quality int, toxic int"


def accuracy(scored, labels, column: str) -> float:
    rows = scored.where("held_out").join(labels, "doc_id").select(F.avg((F.col("predicted") == F.col(column)).cast("double")))
    return rows.first()[0]


def test_quality_rules_learn_held_out_labels(spark):
    rng = random.Random(1)
    good = [prose(rng, rng.randrange(5, 200)) for _ in range(160)]
    bad = [" ".join(f"{w}###" for w in g.split()) for g in good[:40]] + [f"{g[:4]} " * 40 for g in good[40:80]]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 160), 0) for i in range(240)] + [(9001, None, None), (None, 1, 1)], LABELS)
    scored = quality_model.score_quality(docs, labels)
    assert accuracy(scored, labels, "quality") > 0.95
    assert scored.count() == 240 + len(ODD) and scored.where("score is null or score not between 0 and 1").count() == 0
    alone = quality_model.score_quality(docs, labels.where("quality = 1"))
    assert alone.select("predicted").distinct().collect() == [(1,)]
    assert quality_model.score_quality(empty(spark), labels).count() == 0


def test_toxicity_learns_held_out_labels(spark):
    rng = random.Random(2)
    # Invented insults stand for real ones.
    insults = ["grumbleworm", "snotfiddle", "mudbrainer", "clodhopperish"]
    texts = [" ".join(f"{a}{b}" for a, b in zip(rng.choices(["alpha", "beta", "gamma", "delta"], k=60), rng.choices("abcdefgh", k=60))) for _ in range(400)]
    texts = [t + " " + " ".join(rng.choices(insults, k=4)) if i % 5 == 1 else t for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 1)) for i in range(400)] + [(9001, None, None)], LABELS)
    scored = toxicity.score_toxicity(documents(spark, texts), labels)
    assert accuracy(scored, labels, "toxic") > 0.95
    assert scored.where("doc_id >= 9000 and predicted = 1").count() == 0
    assert toxicity.score_toxicity(documents(spark, texts), labels.where("false")).where("score > 0").count() == 0
    assert toxicity.score_toxicity(empty(spark), labels).count() == 0
    alike = toxicity.score_toxicity(documents(spark, texts), labels.where("toxic = 1"))
    assert alike.select("predicted").distinct().collect() == [(1,)]


def test_terms_of_scripts_without_spaces():
    # Made-up sentences that share a word of two characters.
    shared = set(toxicity.term_ids("他真是笨蛋吗")) & set(toxicity.term_ids("这个笨蛋"))
    assert len(shared) == 1 and not shared & set(toxicity.term_ids("他真是好人吗"))


def test_counts_and_votes(spark):
    rng = random.Random(3)
    good = [prose(rng, 80) + ".\n" + prose(rng, 30) for _ in range(60)]
    texts = good + [g.replace(" ", "$$$ ") for g in good[:8]] + ["a b c d e f a b c d e x\nx y\nx y", "one two", "A b ## é" * 5]
    rows = {r.doc_id: r for r in quality_votes.filter_by_votes(documents(spark, texts)).collect()}
    for i, text in [*enumerate(texts), *[o[:2] for o in ODD]]:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[j:j + 5]) for j in range(len(words) - 4)]
        repeated = {j + k for j, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)
    assert all(rows[i].kept for i in range(60)) and not any(rows[i].kept for i in range(60, 68))
    assert quality_votes.filter_by_votes(empty(spark)).count() == 0


def expected_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, full = 1.5 * sum(sizes.values()), set()
    while True:
        left = total - sum(2 * sizes[s] for s in full)
        share = sum(weight[s] for s in order if s not in full)
        over = {s for s in order if s not in full and weight[s] * left / share > 2 * sizes[s]}
        if not over:
            return {s: 2.0 * sizes[s] if s in full else weight[s] * left / share for s in order}
        full |= over


def test_mix_meets_targets_and_repeats(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RUN_ROWS", 7)
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 50)
    rng = random.Random(4)
    docs = documents(spark, [prose(rng, rng.randrange(0, 120)) for _ in range(90)] + [prose(rng, 9000)])
    rows = mixing.words_taken(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes: dict = Counter()
    taken: dict = Counter()
    for r in rows:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    targets = expected_targets(sizes)
    for r in rows:
        assert abs(r.target - targets[source[r.doc_id]]) < 1e-6 and r.source_size == sizes[source[r.doc_id]]
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert sorted(rows) == sorted(mixing.words_taken(docs.repartition(5)).collect())
    assert mixing.words_taken(empty(spark)).count() == 0


def test_mix_counts_repeated_ids_apart(spark):
    text = "one two three four five six seven eight nine ten"
    rows = mixing.words_taken(spark.createDataFrame([(i, text, "a") for i in (1, 1, None, None)], "doc_id long, text string, source string")).collect()
    assert len(rows) == 4 and all(r.size == 10 and r.taken <= 20 for r in rows) and sum(r.taken for r in rows) == 60


def test_schedule_stays_close_to_the_shares(spark):
    targets = spark.createDataFrame([(1, 500_000.0), (2, 300_000.0), (3, 200_000.0), (4, 0.0)], "number int, target double")
    slots = mixing.schedule(targets).orderBy("slot").collect()
    assert [r.slot for r in slots] == list(range(len(slots)))
    seen: dict = Counter()
    for i, r in enumerate(slots, 1):
        assert r.rank == seen[r.number]
        seen[r.number] += 1
        assert abs(seen[1] - 0.5 * i) <= 3 and abs(seen[3] - 0.2 * i) <= 3


# Made-up pages in several layouts, with the text a reader would want.
PAGES = [
    ("<html><head><title>T</title><script>var a='<p>no</p>';</script></head><body><nav><a href=x>Menu</a></nav><article><h1>Big  &amp; small</h1>"
     "<p>First <b>bold</b>\n line<br>next</p><!-- gone --><p>Second</article><div class='comments'><p>Nice post!</p></div><footer>&copy; me</footer></body></html>",
     "Big & small First bold line next Second"),
    ("<body><header>Site</header><main><div class=\"ad\">Buy now</div><p>One<p>Two</main><aside>Links</aside><form>Mail <input></form></body>", "One Two"),
    ("", ""), (None, ""), ("<nav>Only a menu</nav>", ""), ("<article><p>Cut off <i>he", "Cut off he"),
]


def test_page_text(spark):
    rng = random.Random(5)
    more = [(f"<body><nav>{prose(rng, 4)}</nav><div class=ad>{prose(rng, 9)}</div><article><h1>{(h := prose(rng, 3))}</h1><p>{(p := prose(rng, 30))}</p></article>"
             f"<footer>{prose(rng, 6)}</footer></body>", f"{h} {p}") for _ in range(60)]
    pages = [(i, f"u{i}", page) for i, (page, _) in enumerate(PAGES + more)]
    rows = {r.page_id: r for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {i: rows[i].text for i in rows} == {i: t for i, (_, t) in enumerate(PAGES + more)}
    assert all(r.n_chars == len(r.text) and r.url == f"u{i}" for i, r in rows.items())
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_page_text_of_unnamed_layouts(spark):
    rng = random.Random(9)
    pages = []
    for i in range(80):
        title, paragraphs = prose(rng, 4), [prose(rng, rng.randrange(15, 90)) for _ in range(4)]
        top, end = "<div class=x1><div>Start</div><div>Shop</div></div>", "<div class=x9><div>Terms of this site</div></div>"
        pages.append((i, "u", f"<body>{top}<div class=x5><div class=t>{title}</div>" + "".join(f"<p>{p}</p>" for p in paragraphs) + f"</div>{end}</body>", " ".join([title, *paragraphs])))
    found = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string, wanted string")).collect()
    right = sum(r.text == pages[r.page_id][3] for r in found)
    assert right >= 0.95 * len(pages)


def test_licence_statements(spark):
    rng = random.Random(6)
    letters = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(20)) for _ in range(150)]
    texts = [f"{t}\nReleased under the MIT License.\n{t}" if i % 10 == 0 else t for i, t in enumerate(letters)]
    texts += ["Licensed under the Apache License, Version 2.0", "My driving license was under the seat.", "Mit ist ein Wort."]
    found = {(r.doc_id, r.at, r.family) for r in licences.scan_licences(documents(spark, texts)).collect()}
    assert found == {(i, 1, "mit") for i in range(0, 150, 10)} | {(150, 0, "apache")}
    assert licences.scan_licences(empty(spark)).count() == 0


def test_licence_families(spark):
    rng = random.Random(10)
    letters = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(20)) for _ in range(150)]
    # Usual wordings, most of them not among the templates.
    lines = {
        "SPDX-License-Identifier: MIT": "mit", "MIT License": "mit", "Licensed under CC BY-SA 4.0.": "cc-by-sa",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published": "lgpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published": "agpl",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published": "gpl",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that": "isc",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "The general public was free to use the library under the terms of the contract.": None,
    }
    found = {r.doc_id - 150: r.family for r in licences.scan_licences(documents(spark, letters + list(lines))).collect()}
    assert [found.get(i) for i in range(len(lines))] == list(lines.values())


def test_wrapped_licence_notices(spark):
    rng = random.Random(7)
    notices = {
        "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
        "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
        "gpl": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    }
    texts = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(20)) for _ in range(150)]
    texts += [f"Some title\n\n{notice}\n\n{texts[0]}\n{texts[1]}" for notice in notices.values()]
    found = [(r.doc_id, r.at, r.family, r.line) for r in licences.scan_licences(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == [(150 + i, 2, family, notice) for i, (family, notice) in enumerate(notices.items())]


def test_conversations_follow_quotes(spark):
    # Made-up messages: two threads, a nested quote whose nearest source is lost, and odd rows.
    messages = [
        (1, "a", "Shall we  meet?"), (2, "b", "> Shall we meet?\nYes, at ten."), (3, "a", "> > Shall we meet?\n> Yes, at ten.\nFine."),
        (4, "c", "Other topic"), (5, "d", "> other   TOPIC\nAgreed"), (6, "c", "> never seen\n>> Other topic\nHello"),
        (7, "e", "> unknown\nNew start"), (8, "f", None), (8, "f", None), (None, "g", "lost"), (9, "a", ""), (10, "b", "> Fine.\nGood"),
    ]
    rows = {r.message_id: r for r in quotes.conversations(spark.createDataFrame(messages, "message_id long, role string, text string")).collect()}
    assert {i: (r.conversation_id, r.depth) for i, r in rows.items()} == {
        1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (4, 0), 5: (4, 1), 6: (4, 1), 7: (7, 0), 8: (8, 0), 9: (9, 0), 10: (1, 3)}
    assert rows[3].text == "Fine." and rows[1].text == "Shall we  meet?" and rows[8].text == ""
    assert quotes.conversations(spark.createDataFrame([], "message_id long, role string, text string")).count() == 0


def test_replies_find_their_thread(spark):
    # Made-up messages: both threads hold the same short reply, and the last two quotes are cut.
    messages = [
        (1, "a", "Where is the key?"), (2, "b", "Who feeds the cat?"), (3, "c", "> Where is the key?\nThanks"), (4, "d", "> Who feeds the cat?\nThanks"),
        (5, "a", "> > Where is the key?\n> Thanks\nWelcome"), (6, "b", "The first of many points\nThe second of many points"),
        (7, "c", "> The second of many points\nI disagree with that"), (8, "d", "> > The second of many points\n> I disagree with that\nSo do I"),
    ]
    rows = quotes.link_quotes(spark.createDataFrame(messages, "message_id long, role string, text string")).collect()
    assert {r.message_id: r.parent_id for r in rows} == {1: None, 2: None, 3: 1, 4: 2, 5: 3, 6: None, 7: 6, 8: 7}


def test_interleaved_threads_are_told_apart(spark):
    rng = random.Random(12)
    # Made-up threads whose messages alternate; a third of all replies are one of few phrases, and half of the longer quotes lose lines.
    threads: list[list[tuple[int, list[str]]]] = [[] for _ in range(60)]
    messages, parents = [], {}
    for message_id in range(1, 901):
        thread = rng.choice(threads)
        own = [rng.choice(["Thanks a lot", "Yes", "I agree"])] if thread and rng.random() < 1 / 3 else [prose(rng, 8) for _ in range(rng.randrange(1, 4))]
        quoted = []
        for level, (_, lines) in enumerate(reversed(thread[-2:]), 1):
            kept = lines[rng.randrange(len(lines)):] if rng.random() < 0.5 else lines
            quoted = [">" * level + " " + x for x in kept] + quoted
        parents[message_id] = thread[-1][0] if thread else None
        messages.append((message_id, "a", "\n".join(quoted + own)))
        thread.append((message_id, own))
    rows = quotes.link_quotes(spark.createDataFrame(messages, "message_id long, role string, text string")).collect()
    assert sum(r.parent_id == parents[r.message_id] for r in rows) >= 0.9 * len(rows)
