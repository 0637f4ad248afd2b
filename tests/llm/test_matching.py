"""Near duplicates, benchmark passages and repeated lines against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from shopflow.llm import components, decontamination, line_dedup, simhash
from tests.llm.rows import ODD, documents, empty, prose


def slow_fingerprint(text: str) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().translate(bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))))
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(bits: dict[int, int], radius: int) -> dict[int, int]:
    ids = sorted(bits)
    group = {i: i for i in ids}
    moved = True
    while moved:
        moved = False
        for a in ids:
            for b in ids:
                if group[a] > group[b] and (bits[a] ^ bits[b]).bit_count() <= radius:
                    group[a], moved = group[b], True
    return group


def test_near_groups_match_brute_force(spark):
    rng = random.Random(1)
    base = [prose(rng, 300) for _ in range(12)]
    texts = base + [b.replace(" ", "  ").upper() for b in base[:4]]
    for b in base[:6]:
        words = b.split()
        for k in range(6):
            words[rng.randrange(len(words))] = "new"
            texts.append(" ".join(words))
    docs = documents(spark, texts)
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_groups(docs).collect()}
    bits = {i: slow_fingerprint(t) for i, t in enumerate(texts)} | {o[0]: slow_fingerprint(o[1]) for o in ODD}
    assert {i: f for i, (f, _) in found.items()} == bits
    assert {i: c for i, (_, c) in found.items()} == slow_groups(bits, simhash.MAX_BITS)
    assert simhash.near_groups(empty(spark)).count() == 0


def test_tiles_of_large_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 20)
    rng = random.Random(2)
    start = rng.getrandbits(63)
    bits = {start}
    for _ in range(300):
        bits.add(rng.choice(sorted(bits)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    bits |= {rng.getrandbits(64) for _ in range(200)}
    named = dict(enumerate(sorted(bits)))
    nodes = spark.createDataFrame([(i, b - (1 << 64) if b >> 63 else b) for i, b in named.items()], "node long, bits long")
    links = simhash._links(nodes, 4)
    assert all((named[r.a] ^ named[r.b]).bit_count() <= 4 for r in links.collect())
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert {i: found.get(i, i) for i in named} == slow_groups(named, 4)


def slow_windows(text: str, items: dict) -> tuple[int, int, list[str]]:
    def words(t):
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)

    own, hit, names = words(text), set(), set()
    for name, item in items.items():
        w = words(item)
        size = min(13, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for j in range(len(own) - size + 1):
                if own[j:j + size] == w[i:i + size]:
                    hit.update(range(j, j + size))
                    names.add(str(name))
    return len(own), len(hit), sorted(names)


def test_benchmark_windows_match_brute_force(spark):
    rng = random.Random(3)
    items = {i: prose(rng, n, 60) for i, n in enumerate([30, 13, 14, 40, 5, 2, 1])}
    items |= {7: "", 8: None, 9: items[0], 10: "ÀB cÉ-dé " + prose(rng, 12, 60)}
    texts = [prose(rng, 60, 60) for _ in range(10)]
    for k in (0, 1, 3, 4, 5, 6, 10):
        cut = items[k].split()
        texts.append(prose(rng, 20) + ". " + "-".join(cut).upper() + "! " + prose(rng, rng.randrange(200)))
        texts.append(prose(rng, 5) + " " + " ".join(cut[1:14]))
    texts += ["àb CÉ dé", items[0] + " " + items[0]]
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_windows(documents(spark, texts), bench).collect()}
    for i, text in [*enumerate(texts), *[o[:2] for o in ODD]]:
        n, hit, names = slow_windows(text, items)
        r = found[i]
        assert (r.n_words, r.n_hit, r.n_items) == (n, hit, len(names)), (i, text)
        assert r.items_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
        assert r.contaminated == (hit > 0 and 20 * hit >= n)
    twice = spark.createDataFrame([(i, t) for i in (None, 7) for t in (texts[0], next(iter(items.values())), "clean words")], "doc_id long, text string")
    for r in decontamination.find_windows(twice, bench).collect():
        assert (r.n_words, r.n_hit) in {slow_windows(t, items)[:2] for _, t in twice.collect()}
    assert decontamination.find_windows(twice, bench).where("n_hit > 0").groupBy("doc_id").count().count() == 2
    none = decontamination.find_windows(documents(spark, texts[:2]), bench.where("false"))
    assert none.where("contaminated").count() == 0 and none.count() == 6
    assert decontamination.find_windows(empty(spark), bench).count() == 0


def distance(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@given(st.binary(max_size=12).map(lambda b: bytes(97 + x % 3 for x in b)), st.binary(max_size=12).map(lambda b: bytes(97 + x % 3 for x in b)), st.integers(0, 4))
def test_edit_distance(a, b, limit):
    assert line_dedup.within_edits(a, b, limit) == (distance(a, b) <= limit)


def near(a: str, b: str) -> bool:
    x, y = a.split(), b.split()
    return distance(x, y) <= min(min(len(x), len(y)) // 12, 5) or distance(a, b) <= 1


@given(st.lists(st.sampled_from(["a", "bc", "é", "the"]), min_size=8, max_size=60), st.randoms(use_true_random=False))
def test_near_lines_share_a_key(words, rng):
    line, other = " ".join(words), list(words)
    for _ in range(rng.randrange(len(words) // 12 + 1)):
        at = rng.randrange(len(other))
        other[at:at + rng.randrange(2)] = rng.choice([[], ["new"], ["a"]])
    at = rng.randrange(len(line))
    for changed in (" ".join(other), line[:at] + rng.choice(["", " ", "x"]) + line[at + rng.randrange(2):]):
        changed = changed.strip()
        assert line_dedup.are_near(line.encode(), changed.encode()) == near(line, changed)
        if near(line, changed) and len(changed.split()) >= line_dedup.MIN_WORDS:
            assert set(line_dedup.line_keys(line.encode())) & set(line_dedup.line_keys(changed.encode()))


def test_near_lines_of_any_length_share_a_key():
    rng = random.Random(8)
    for _ in range(20_000):
        words = [f"w{rng.randrange(9)}" for _ in range(rng.randrange(12, 140))]
        other = list(words)
        for _ in range(min(len(words) // 12, 5)):
            at = rng.randrange(len(other))
            other[at:at + rng.randrange(2)] = rng.choice([[], ["new"]])
        if distance_allowed(words, other):
            a, b = (set(line_dedup.line_keys(" ".join(x).encode())) for x in (words, other))
            assert a & b, (words, other)


def distance_allowed(words: list[str], other: list[str]) -> bool:
    return line_dedup.within_edits(words, other, min(min(len(words), len(other)) // 12, 5))


def test_other_columns_stay(spark):
    line = "one line of more than eight words that two documents share"
    rows = [(1, line, 7, 8, None), (2, f"{line}\nnew", 9, None, "x"), (None, line, 1, 1, "y"), (3, line + " end" * 300_000, 0, 0, "z")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, _id int, gone_id int, Id_Slot string")
    out = line_dedup.drop_repeated_lines(frame)
    assert out.columns == [*frame.columns, "n_dropped"]
    found = {r.doc_id: tuple(r) for r in out.collect()}
    assert found == {1: (*rows[0], 0), 2: (2, "new", 9, None, "x", 1), None: (*rows[2], 0), 3: (*rows[3], 0)}


def test_longer_lines_may_differ_in_more(spark):
    line = "Le café du coin ouvre à sept heures et ferme tard le soir quand les derniers clients sont enfin partis chez eux"
    texts = [line, line.replace("derniers", "nombreux"), line.replace("é", "e"), line.replace("sept", "huit").replace("soir", "matin").replace("chez", "vers")]
    out = line_dedup.drop_repeated_lines(documents(spark, texts, odd=False)).orderBy("doc_id")
    assert [r.n_dropped for r in out.collect()] == [0, 1, 1, 0]


def test_lines_without_spaces_take_part(spark):
    line = "春天来了花园里的树木都长出了新的叶子孩子们在草地上奔跑"
    texts = [line, line, line.replace("花园", "公园"), "春天来了", "春天来了", "ฤดูใบไม้ผลิมาถึงแล้วต้นไม้ในสวน", "ฤดูใบไม้ผลิมาถึงแล้วต้นไม้ในสวน"]
    out = line_dedup.drop_repeated_lines(documents(spark, texts, odd=False)).orderBy("doc_id")
    assert [r.n_dropped for r in out.collect()] == [0, 1, 1, 0, 0, 0, 1]


def test_repeated_lines_match_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    lines = [prose(rng, 12) for _ in range(15)]
    pool = lines + [prose(rng, 30) for _ in range(4)]
    pool += [x.replace(x.split()[k], "other", 1) for x in pool[-4:] for k in (3, 20)] + [x[:k] + "#" + x[k + 1:] for x in lines[:8] for k in rng.sample(range(len(x)), 4)] + [x[1:] for x in lines[:5]] + ["short line"]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 5))) for _ in range(40)]
    earlier, expected = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in text.split("\n"):
            long = len(line.split()) >= line_dedup.MIN_WORDS
            if not (long and any(near(line, e) for e in earlier)):
                kept.append(line)
            if long:
                earlier.append(line)
        expected[i] = "\n".join(kept)
    for tile in (1000, 3):
        monkeypatch.setattr(line_dedup, "TILE_LINES", tile)
        out = {r.doc_id: r for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
        assert {i: out[i].text for i in expected} == expected
        assert all(r.n_chars == len(r.text) for i, r in out.items() if i < 9000)
        assert {i: out[i].text for i, *_ in ODD} == {o[0]: o[1] for o in ODD}
    assert line_dedup.drop_repeated_lines(empty(spark)).count() == 0


def test_components_of_random_links(spark):
    rng = np.random.default_rng(5)
    pairs = rng.integers(0, 300, (200, 2)).tolist() + [[i, i + 1] for i in range(400, 460)] + [[500, i] for i in range(501, 560)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    group = {n: n for p in pairs for n in p if p[0] != p[1]}
    for _ in group:
        for a, b in pairs:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    assert found == group
