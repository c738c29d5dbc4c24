"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the plain forms.  A tagger trained on labelled spans adds
those written in other ways ("name at host dot com", "555-0134-77", numbers
with a wrong check digit).  It reads every character of a text, in windows
that overlap.  Its finds in all windows of a text are settled together: the
set of spans without overlaps that the windows support most.  Finds without a
digit, an @ or the word "dot" are dropped, as no written form lacks them all.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.common import map_batches, whole_texts
from fleetscope.llm.tagger import Tagger, character_ids, train

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # kind, start, end

WINDOW = 768  # most characters in a window
OVERLAP = 48  # characters that neighbouring windows share, at least
MARGIN = " " * 8  # stands before and after each text, whose ends would look like those of a cut window otherwise
AT_ONCE = 512  # windows decoded together

_LOCAL = "[A-Za-z0-9._%+-]"
_ADDRESS = rf"{_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
EMAIL_NEXT, EMAIL = re.compile(_ADDRESS), re.compile(rf"(?<!{_LOCAL}){_ADDRESS}")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARKS = re.compile(r"[0-9@]+|\b[Dd][Oo][Tt]\b")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others: every second one from the right doubled, digit sums add up to tens."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns by kind and start; per kind they are leftmost and do not overlap.

    Each pattern reads a text once, whatever it holds: a run of characters
    that cannot start a match at its first place is not tried again at the next.
    """
    spans, at = [], 0
    while "@" in text and (m := EMAIL_NEXT.match(text, at) or EMAIL.search(text, at)):
        spans.append((0, m.start(), m.end()))
        at = m.end()
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.group().split(".")):
            spans.append((1, m.start(), m.end()))
    for m in DIGITS.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((2, m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m.group()) <= 15:
            spans.append((3, m.start(), m.end()))
    return spans


def labelled_examples(prose: list[str], count: int, length: int = 64, seed: int = 11) -> list[tuple[str, list[Span]]]:
    """Texts of ``length`` characters with labelled spans, for training and testing a tagger.

    Personal data in many written forms, and things that look like it but
    are not (versions, dates, prices, keys), stand between words of ``prose``.
    """
    random = np.random.default_rng(seed)
    words = [w for text in prose for w in text.split() if len(w) < 15 and not MARKS.search(w)] or ["a", "word"]
    pick = lambda options: options[random.integers(len(options))]
    digits = lambda n: "".join(map(str, random.integers(0, 10, n)))
    name = lambda: re.sub("[^a-z]", "", pick(words).lower()) or "name"

    def email() -> str:
        user = pick([name(), f"{name()}.{name()}", f"{name()}.{digits(2)}", f"{name()}_{digits(3)}"])
        host = [pick([name(), f"mail{digits(1)}"]), *([name()] if random.random() < 0.5 else []), pick(["com", "org", "net", "de", "fr", "es"])]
        at, dot = pick([("@", ".")] * 4 + [(" at ", " dot "), ("(at)", "."), (" [at] ", " [dot] "), (" @ ", "."), (" AT ", " DOT ")])
        return user + at + dot.join(host)

    def ip() -> str:
        return pick([".", ".", ".", "[.]", " . "]).join(str(random.integers(1, 256)) for _ in range(4))

    def card() -> str:
        mark = pick(["", "", " ", "-", "."])
        return mark.join(digits(n) for n in pick([(4, 4, 4, 4)] * 4 + [(4, 6, 5)]))

    def phone() -> str:
        area, rest = digits(3), f"{digits(3)}-{digits(4)}"
        return pick([f"+1 ({area}) {rest}", f"+1 ({area}) {rest}", f"({area}) {rest}", f"{area}-{rest}", f"{area}.{digits(3)}.{digits(4)}",
                     f"+{digits(2)} {digits(2)} {digits(4)} {digits(4)}", f"00{digits(2)} {digits(3)} {digits(7)}"])

    def other() -> str:
        key = "".join(pick("0123456789abcdef") for _ in range(random.integers(24, 41)))
        return pick([f'token = "{key}"', key, f"version {digits(1)}", f"v{digits(1)}.{digits(1)}.{digits(2)}", f"CC BY-NC {digits(1)}.0.",
                     f"20{digits(2)}-0{digits(1)}-1{digits(1)}", f"1{digits(1)}:{digits(2)}", f"{digits(2)},{digits(3)}.{digits(2)}", digits(4), digits(7),
                     f"@{name()}", "the dot", f"{digits(2)} %", f"no. {digits(5)}", f"{digits(1)}.{digits(1)}"])

    examples = []
    while len(examples) < count:
        after = pick([" "] * 6 + ["!! ", "$$$ ", "### ", " | ", ",\n"])
        text, spans = after.join(pick(words) for _ in range(random.integers(0, 8)))[-length // 2 :] + after, []
        while len(text) < length:
            kind = random.integers(0, 8)
            piece = (email, ip, card, phone)[kind]() if kind < 4 else other() if kind < 6 else pick(words)
            piece = piece.upper() if random.random() < 0.1 else piece
            if kind < 4:
                spans.append((int(kind), len(text), len(text) + len(piece)))
            text += piece + after
        # like a window, an example may begin and end inside of a span
        start = random.integers(0, len(text) - length + 1)
        cut = [(k, max(a - start, 0), min(b - start, length)) for k, a, b in spans if b > start and a < start + length]
        examples.append((text[start : start + length], cut))
    return examples


def fit_tagger(docs: DataFrame, texts: int = 200, max_chars: int = 20_000, examples: int = 6000) -> Tagger:
    """Train the tagger between words of at most ``texts`` documents of up to ``max_chars`` characters, chosen by hash."""
    short, key = docs.where(F.length("text").between(1, max_chars)), F.xxhash64("text")
    keys = [r.key for r in short.select(key.alias("key")).distinct().orderBy("key").limit(texts).collect()]
    sample = short.where(key.isin(keys)).select("text").distinct().collect()
    return train(labelled_examples(sorted(r.text for r in sample), examples), len(KINDS))


def windows(size: int) -> tuple[list[int], int]:
    """Starts and length of the windows that cover ``size`` characters; all are equally long and share OVERLAP or more."""
    count = max(-(-(size - OVERLAP) // (WINDOW - OVERLAP)), 1)
    length = min(-(-(size - OVERLAP) // count) + OVERLAP, size)
    return [i * (size - length) // max(count - 1, 1) for i in range(count if size else 0)], length


def found_in_windows(tagger: Tagger, texts: list[str]) -> list[dict[Span, float]]:
    """For each text the spans found in its windows, and how strongly all windows together support them."""
    found: list[dict[Span, float]] = [{} for _ in texts]
    ids = [character_ids(f"{MARGIN}{text}{MARGIN}") if text else np.zeros(0, np.uint8) for text in texts]
    places = sorted((length, i, at) for i, own in enumerate(ids) for starts, length in [windows(len(own))] for at in starts)
    for first in range(0, len(places), AT_ONCE):
        part = places[first : first + AT_ONCE]
        width = part[-1][0]
        # windows decoded together become equally long: they begin earlier near the end of their text, only short texts are filled up
        part = [(i, max(min(at, len(ids[i]) - width), 0)) for _, i, at in part]
        read = np.full((len(part), width), ord(" "), np.uint8)
        for row, (i, at) in zip(read, part):
            own = ids[i][at : at + width]
            row[: len(own)] = own
        tags, chance = tagger.decode(read)
        for w, t in zip(*np.nonzero(tags % 2)):
            end, (i, at) = t + 1, part[w]
            while end < width and tags[w, end] == tags[w, t] + 1:
                end += 1
            start, stop = (min(max(int(at + x) - len(MARGIN), 0), len(texts[i])) for x in (t, end))
            # a span cut by the window's edge is whole in a neighbour
            if t > 0 and end < width and MARKS.search(texts[i], start, stop):
                span = (int(tags[w, t]) // 2, start, stop)
                found[i][span] = found[i].get(span, 0.0) + float((chance[w, t:end] - 0.5).sum())
    return found


def settled(found: dict[Span, float], taken: Iterable[Span]) -> list[Span]:
    """Of spans with weights, the set without overlaps that weighs most; those that meet ``taken`` are left out."""
    covered: list[list[int]] = []  # disjoint stretches
    for start, end in sorted((a, b) for _, a, b in taken):
        if covered and start <= covered[-1][1]:
            covered[-1][1] = max(covered[-1][1], end)
        else:
            covered.append([start, end])

    def free(a: int, b: int) -> bool:
        following = bisect_right(covered, a, key=lambda c: c[1])
        return following == len(covered) or b <= covered[following][0]

    spans = sorted((b, a, k, w) for (k, a, b), w in found.items() if w > 0 and b - a >= 7 and free(a, b))
    ends, best, chosen = [0], [0.0], [None]
    for b, a, kind, weight in spans:
        before = bisect_right(ends, a) - 1
        better = best[before] + weight > best[-1]
        ends.append(b)
        best.append(best[before] + weight if better else best[-1])
        chosen.append((before, (kind, a, b)) if better else None)
    out, i = [], len(chosen) - 1
    while i > 0:
        if chosen[i] is None:
            i -= 1
        else:
            i, span = chosen[i]
            out.append(span)
    return out


def personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Find personal data in whole texts.

    Per row: doc_id, plain (spans of the fixed patterns) and added (those of
    the tagger that overlap none of them), both arrays of kind, start and end
    in code points, by kind and start.  Null and blank texts have none;
    repeated rows are read each time; other columns are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    rows = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(spans)]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = part.column("text").to_pylist()
                plain = [plain_spans(t) for t in texts]
                added = [settled(f, p) for f, p in zip(found_in_windows(tagger, texts), plain)]
                columns = [pa.array([rows(s) for s in spans], pa.list_(span)) for spans in (plain, added)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "plain", "added"])

    spans = "array<struct<kind:string,start:long,end:long>>"
    return map_batches(whole_texts(docs), searched, f"doc_id long, plain {spans}, added {spans}")
