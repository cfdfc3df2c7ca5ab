"""Plain Python versions of what the operators compute, for small inputs, and rows made up for the tests."""

import hashlib
import math
import re
from collections import Counter

import xxhash

LOWER = {c: c + 32 for c in range(65, 91)}

#: Invented texts: null, empty, blank, one word, repeats, accents, odd spaces, control characters, a long text.
ODD_TEXTS = [None, "", "  \n\t ", "word", "the the the the the the the the the the the the",
             "Ünïcode ÉÀ wörds \U0001f600 and\x0bmore\x1fparts here", "one two three four five six seven eight nine ten eleven",
             "line one is here\nline one is here\n\n \nother line\r\nline one is here", "x" * 3000,
             " ".join(f"w{i % 97}" for i in range(5000)), "one two three four five six seven eight nine ten eleven"]


def odd_documents(spark):
    rows = [(i, t, "en" if i % 3 else None, "clash", -1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id string, n_words int").repartition(3)


def leaks(text, items, window_words=10):
    """Number of words, number of words in benchmark windows, and the items found."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    words, hit, found = split(text), set(), set()
    for item, item_text in items:
        w = split(item_text)
        n = min(window_words, len(w))
        windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(item)
    return len(words), len(hit), found


def quality_counts(text):
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    words = split(text or "")
    lines = [x for x in (text or "").split("\n") if split(x)]
    grams = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if grams[tuple(words[i:i + 5])] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def class_shares(text):
    """Numbers of a-z, A-Z, 0-9, white space, characters beyond ASCII, and all others."""
    kind = lambda c: (0 if "a" <= c <= "z" else 1 if "A" <= c <= "Z" else 2 if "0" <= c <= "9" else 3 if c in " \t\n\v\f\r" else 4 if c > "\x7f" else 5)
    found = Counter(map(kind, text or ""))
    return [found[k] for k in range(6)]


def js_distance(counts, shares):
    found = [n / max(sum(counts), 1) for n in counts]
    part = lambda a, b: a * math.log2(2 * a / (a + b)) if a > 0 else 0
    return math.sqrt(max(0, sum(part(p, q) + part(q, p) for p, q in zip(found, shares)) / 2))


def divergences(rows, common=12):
    """Distance of each text to its nearest language, for rows ``(text, lang)``."""
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    references = []
    for lang in sorted({lang for _, lang in rows if lang}):
        own = [t for t, x in rows if x == lang]
        classes = [sum(c) for c in zip(*map(class_shares, own))]
        counts = Counter(w for t in own for w in words(t))
        if counts:
            top = sorted(counts, key=lambda w: (-counts[w], w))[:common]
            shares = [counts[w] / counts.total() for w in top]
            references.append(([c / max(sum(classes), 1) for c in classes], top, [*shares, max(0, 1 - sum(shares))]))
    found = []
    for text, _ in rows:
        have = Counter(words(text))
        found.append(min((js_distance(class_shares(text), classes) + js_distance(
            [*(have[w] for w in top), have.total() - sum(have[w] for w in top)], shares)) / 2 for classes, top, shares in references))
    return found


def fingerprint(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(links, nodes):
    """Smallest node reachable from each node."""
    up = {n: n for n in nodes}

    def root(n):
        while up[n] != n:
            up[n] = n = up[up[n]]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        up[b] = a
    return {n: root(n) for n in nodes}


def near_duplicates(docs, radius=2):
    prints = {d: fingerprint(t) for d, t in docs}
    ids = list(prints)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[:i] if (prints[a] ^ prints[b]).bit_count() <= radius]
    return prints, components(links, ids)


def without_earlier_repeats(docs, length=50):
    """For each id: bytes, removed bytes, removed runs and the checksum of what is left."""
    first, data = {}, [(d, (t or "").encode()) for d, t in docs]
    for d, b in data:
        for i in range(len(b) - length + 1):
            w = b[i:i + length]
            first[w] = min(first.get(w, d), d)
    result = {}
    for d, b in data:
        cut = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if first[b[i:i + length]] < d:
                cut[i:i + length] = b"\1" * length
        spans = len(re.findall(b"\1+", bytes(cut)))
        result[d] = (len(b), sum(cut), spans, hashlib.sha256(bytes(x for x, c in zip(b, cut) if not c)).hexdigest())
    return result


def middle_filling(doc_id, text):
    """Code points, form, lengths of prefix and middle, and the rearranged text."""
    text, key = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(key[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(d % (len(text) + 1) for d in draws[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if draws[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def vector_codes(vectors, parts=8, entries=16, rounds=6):
    """Code and error of each ``(id, vector)``, and the codebooks, with every part compared to every entry each time."""
    split = lambda v: [tuple(v[i:i + len(v) // parts]) for i in range(0, len(v), len(v) // parts)]
    rows = [(i, split([math.floor(4096 * x) for x in v])) for i, v in sorted(vectors) if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    books = [[v[p] for _, v in rows[:entries]] for p in range(parts)]
    nearest = lambda part, book: min((sum((x - y) ** 2 for x, y in zip(part, entry)), e) for e, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            found = [[] for _ in book]
            for _, v in rows:
                found[nearest(v[p], book)[1]].append(v[p])
            books[p] = [tuple(sum(c) // len(f) for c in zip(*f)) if f else entry for f, entry in zip(found, book)]
    last = [(i, [nearest(v[p], books[p]) for p in range(parts)]) for i, v in rows]
    return [(i, bytes(e for _, e in n), sum(d for d, _ in n)) for i, n in last], books
