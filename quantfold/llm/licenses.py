"""License notices in texts, by patience alignment with templates.

Text and notice are anchored on the words that occur exactly once in both.
The longest increasing run of anchors is kept, and the gaps between anchors
are aligned in the same way, where further words have become unique.  The
share of the notice's words that find their place is its coverage.

Templates are one-line notices, the headers of source files and whole license
texts; the latter two lie in the folder ``license_texts``.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame

from quantfold.llm.text import slices

#: Short notices that authors put into their texts.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
#: Sentences that name one of several licenses; without all of them a text would match that of a sibling.
SENTENCES = {
    "Released under the {} License.": {"BSD": "BSD", "ISC": "ISC", "Apache": "Apache"},
    "This work is licensed under the GNU {}.": {
        "GPL-2.0": "General Public License, version 2", "LGPL-2.1": "Lesser General Public License, version 2.1",
        "LGPL-3.0": "Lesser General Public License, version 3", "AGPL-3.0": "Affero General Public License, version 3"},
}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
LEAST_COVERAGE = 0.8
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGE = ".,;:!?()[]{}<>\"'*#|"


def plain(word: str) -> str:
    return word.strip(_EDGE).lower()


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Matched (text, template) word positions, increasing in both."""
    matches: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        once = {w for w, n in Counter(text[a:b]).items() if n == 1}
        once &= {w for w, n in Counter(template[c:d]).items() if n == 1}
        if not once:
            continue
        place = {w: i for i, w in enumerate(text[a:b], a) if w in once}
        anchors = _longest_increasing([(place[w], j) for j, w in enumerate(template[c:d], c) if w in once])
        matches += anchors
        edges = [(a - 1, c - 1), *anchors, (b, d)]
        gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if i + 1 < k and j + 1 < m]
    return sorted(matches)


def _longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs increasing in both places (patience sorting); the pairs come in order of the second."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for index, (place, _) in enumerate(pairs):
        pile = bisect_left(tops, place)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [place], [index]
    out, index = [], piles[-1] if piles else -1
    while index >= 0:
        out.append(pairs[index])
        index = before[index]
    return out[::-1]


@dataclass(frozen=True)
class Template:
    """The words of a notice, their counts with the longest words first, and the places of its telling words."""

    license: str
    words: list[str]
    counts: dict[str, int]
    telling: dict[str, list[int]]


def template(name: str, text: str, least: float) -> Template:
    words = [plain(w) for w in _WORD.findall(text)]
    count = Counter(words)
    telling = {word: [i for i, w in enumerate(words) if w == word] for word in _telling(words, least)}
    return Template(name, words, {w: count[w] for w in sorted(count, key=lambda w: (-len(w), w))}, telling)


def known_notices() -> list[tuple[str, str]]:
    """(license, text) of all one-line notices, file headers and license texts."""
    out = [*NOTICES.items()]
    out += [(name, sentence.format(words)) for sentence, names in SENTENCES.items() for name, words in names.items()]
    for kind, title in CREATIVE_COMMONS.items():
        for version, port in (("4.0", "International"), ("3.0", "Unported")):
            out.append((f"CC-{kind}-{version}", f"This work is licensed under a Creative Commons {title} {version} {port} License."))
            out.append((f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}."))
    for form in ("header", "text"):
        stored = sorted((files("quantfold.llm") / "license_texts" / form).iterdir(), key=lambda file: file.name)
        out += [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in stored]
    return list(dict.fromkeys(out))


def _can_cover(have: Counter, known: Template, least: float) -> bool:
    """Whether the words at hand, in whatever order, are enough of the template's."""
    missing = (1 - least) * len(known.words) + 1e-9
    for word, count in known.counts.items():
        if (lacking := count - have.get(word, 0)) > 0:
            missing -= lacking
            if missing < 0:
                return False
    return True


def notices_in(text: str, templates: list[Template], least: float) -> list[tuple[str, float, int, int]]:
    """(license, coverage, start, end) of each notice found, by start; of overlapping ones that with most words in place."""
    words = [word.strip(_EDGE) for word in _WORD.findall(text.lower())]
    have = Counter(words)
    possible = [known for known in templates if len(words) >= least * len(known.words) - 1e-9
                and not have.keys().isdisjoint(known.telling) and _can_cover(have, known, least)]
    if not possible:
        return []
    spans = [(m.start(), m.end()) for m in _WORD.finditer(text)]
    where: dict[str, list[int]] = {}
    for i, word in enumerate(words):
        where.setdefault(word, []).append(i)
    found = []
    for known in possible:
        size = len(known.words)
        slack, step, following = size // 4 + 1, size // 32 + 1, -size
        for start in sorted({at - j for word, places in known.telling.items() for at in where.get(word, []) for j in places}):
            if start < following:
                continue
            following = start + step
            first, end = max(0, start - slack), max(0, start + size + slack)
            if not _can_cover(Counter(words[first:end]), known, least):
                continue
            matches = align(words[first:end], known.words)
            if len(matches) < least * size:
                continue
            # The window may have cut the notice off; another one starts where the notice does.
            again = max(0, first + matches[0][0] - matches[0][1] - slack)
            better = align(words[again:again + size + 2 * slack], known.words)
            if len(better) > len(matches):
                first, matches = again, better
            following = first + matches[-1][0] + 1
            found.append((len(matches), len(matches) / size, known.license, first + matches[0][0], following - 1))
    kept: list[tuple[str, float, int, int]] = []
    for _, coverage, name, first, last in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[3])):
        start, end = spans[first][0], spans[last][1]
        if all(end <= k[2] or k[3] <= start for k in kept):
            kept.append((name, coverage, start, end))
    return sorted(kept, key=lambda k: k[2])


def _telling(words: list[str], least: float) -> list[str]:
    """So many of the longest words that a text with enough coverage must hold one of them."""
    count = Counter(words)
    missing, out = len(words) - least * len(words), []
    for word in sorted(count, key=lambda w: (-len(w), w)):
        out.append(word)
        missing -= count[word]
        if missing < -1e-9:
            break
    return out


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None, least: float = LEAST_COVERAGE) -> DataFrame:
    """Per document its license notices.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``license`` and ``coverage`` of the best notice (the first of
    equals; null where there is none), and ``notices``: array of ``license``,
    ``coverage``, ``start`` and ``end`` in characters, end exclusive.
    """
    templates = [template(name, text, least) for name, text in (notices.items() if notices else known_notices())]
    fields = [("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [notices_in(text or "", templates, least) for text in batch.column("text").to_pylist()]
            best = [max(f, key=lambda n: (n[1], -n[2])) if f else (None, None) for f in found]
            rows = [[dict(zip(("license", "coverage", "start", "end"), n)) for n in f] for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([b[0] for b in best], pa.string()),
                 pa.array([b[1] for b in best], pa.float64()), pa.array(rows, pa.list_(pa.struct(fields)))],
                ["doc_id", "license", "coverage", "notices"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, license string, coverage double,"
             " notices array<struct<license:string,coverage:double,start:int,end:int>>")
