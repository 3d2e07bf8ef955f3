"""Plain versions of the corpus operators, for a few documents at a time."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def lower(text):
    return (text or "").translate(LOWER)


def licenses(text, phrases):
    """(n_words, sorted starts, sorted labels)"""
    words = WORD.findall(lower(text))
    found = [(i, label) for label, phrase in phrases for p in [phrase.split()]
             for i in range(len(words)) if words[i:i + len(p)] == p]
    return len(words), sorted(i for i, _ in found), sorted({x for _, x in found})


def overlap(docs, items, window=13):
    """{doc_id: (n_words, n_hit, item ids)}"""
    windows = defaultdict(set)
    for item, text in items:
        w = WORD.findall(lower(text))
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            windows[tuple(w[i:i + size])].add(item)
    sizes, out = {len(x) for x in windows}, {}
    for doc, text in docs:
        w, hit, ids = WORD.findall(lower(text)), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if (own := windows.get(tuple(w[i:i + size]))):
                    hit.update(range(i, i + size))
                    ids |= own
        out[doc] = (len(w), len(hit), sorted(ids))
    return out


def repeats(docs, length=50):
    """{doc_id: (n_bytes, n_removed, n_spans, kept)}"""
    data = {d: (t or "").encode() for d, t in docs}
    first = {}
    for d in sorted(data):
        for i in range(len(data[d]) - length + 1):
            first.setdefault(data[d][i:i + length], d)
    out = {}
    for d, b in data.items():
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if first[b[i:i + length]] < d:
                gone[i:i + length] = b"\1" * length
        out[d] = (len(b), sum(gone), len(re.findall(b"\1+", gone)), bytes(x for x, g in zip(b, gone) if not g))
    return out


def fingerprint(text, width=3):
    words = SPACED.findall(lower(text))
    if not words:
        return 0
    grams = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, most=2):
    """{doc_id: smallest doc_id that links lead to}"""
    ids, root = list(prints), {d: d for d in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(ids):
        for b in ids[:i]:
            if (prints[a] ^ prints[b]).bit_count() <= most:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: find(d) for d in ids}


def word_scores(docs, training):
    """{doc_id: (n_tokens, n_known, train_tokens, base_score)}"""
    tokens = lambda t: [*SPACED.findall(lower(t)), None]
    counts = Counter(w for t in training for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    return {d: (len(w), sum(counts[x] > 0 for x in w), n, sum(math.log10((counts[x] + .5) / (n + .5 * (v + 1))) for x in w))
            for d, t in docs for w in [tokens(t)]}


def tree_scores(docs, training, longest, least, divergence, prior):
    """{doc_id: log10 probability by the suffix tree}"""
    tokens = lambda t: [None, *SPACED.findall(lower(t)), None]
    after = defaultdict(Counter)
    for w in map(tokens, training):
        for i in range(1, len(w)):
            for size in range(min(longest, i) + 1):
                after[tuple(w[i - size:i])][w[i]] += 1
    single, states = after[()], set()
    below = sum(single.values()) + .5 * (len(single) + 1)

    def chance(context, word):
        if not context:
            return (single[word] + .5) / below
        shorter = chance(context[1:], word)
        return (after[context][word] + prior * shorter) / (sum(after[context].values()) + prior) if context in states else shorter

    for context in sorted(after, key=len)[1:]:
        n = sum(after[context].values())
        if n >= least and sum(c * math.log(c / n / chance(context[1:], w)) for w, c in after[context].items()) >= divergence:
            states.add(context)
    reach = lambda w, i: tuple(w[max(0, i - longest):i])
    return {d: sum(math.log10(chance(reach(w, i), w[i])) for i in range(1, len(w))) for d, t in docs for w in [tokens(t)]}


def conversation(turns):
    """(n_turns, digest of roles and texts, learned text) of (turn, role, text) rows"""
    turns = sorted((t, r or "", x or "") for t, r, x in turns)
    return len(turns), sha("".join(f"{r}\n{x}\n" for _, r, x in turns)), "".join(x for _, r, x in turns if r == "assistant")


def hash_tree(nodes):
    """(root, [what stands before and after each node, level by level]) for neighbours joined by threes"""
    ways, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        joined, groups = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at:at + 3]
            for k in range(len(run)):
                for leaf in members[at + k]:
                    ways[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
            joined.append(sha("".join(run)))
            groups.append(sum(members[at:at + 3], []))
        nodes, members = joined, groups
    return nodes[0], ways


def spellings(texts):
    """{word: (form, root, n, n_near, form_n)}"""
    counts = Counter(w for t in texts for w in re.findall("[A-Za-z\u00C0-\u00FF]+", lower(t)))
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))

    close = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in close.items() if v}
    form = {w: f for w, f in best.items() if counts[f] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(close[w]), counts.get(form.get(w))) for w, n in counts.items()}
