"""The same results by plain counting in memory, to compare operators with."""

import hashlib
import re
from collections import Counter, defaultdict

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def kept_lines(rows, min_length=40, min_docs=5):
    """(id, kept text, lines, dropped lines) of each (id, text)."""
    keys = [[line.strip(BLANKS).translate(LOWER) for line in (t or "").split("\n")] for _, t in rows]
    held = defaultdict(list)
    for (i, _), own in zip(rows, keys):
        for k in set(own):
            held[k].append(i)
    out = []
    for (i, t), own in zip(rows, keys):
        lines = (t or "").split("\n")
        kept = [line for line, k in zip(lines, own) if len(k) < min_length or len(held[k]) < min_docs or i == max(held[k])]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def divergence_of(rows, min_docs=30, top=50):
    """(lang, source, part, item, value, rank) of (text, lang, source) rows."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        counts[lang, source].update(found)
        docs[lang].update(set(found))
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def parts(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        q, p = parts(whole), {s: parts(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(q[t] - p[s][t], t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                yield from ((lang, s, part, item, -v, rank) for rank, (v, _, item) in enumerate(found, 1))


def trie_of(chats):
    """Nodes of {id: turns}: id, depth, parent's id, members, children, leaves, saved words and digest of those that end there."""
    members = defaultdict(list)
    for c in sorted(chats):
        for d in range(len(chats[c]) + 1):
            members[tuple(chats[c][:d])].append(c)
    children, leaves, saved = Counter(n[:-1] for n in members if n), Counter(), Counter()
    for node, m in members.items():
        own = (len(m) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += own
            leaves[node[:d]] += node not in children
    for node, m in members.items():
        ends = ",".join(str(c) for c in m if len(chats[c]) == len(node))
        yield (m[0], len(node), members[node[:-1]][0] if node else None, len(m), children[node], leaves[node], saved[node],
               hashlib.sha256(ends.encode()).hexdigest())
