"""Secret scan: known credential patterns, and formats inferred from the credentials they find.

Patterns find assignments (``password=...``), access keys and long hex strings. The values
they find are labelled examples of what credentials look like in this corpus. From them,
state merging on a prefix tree (the ALERGIA test) infers one probabilistic automaton per
kind over character classes; one more is inferred from ordinary long tokens. Every other
long token is then scored by how much likelier a credential automaton makes it than the
ordinary one.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizgleaner.llm.rows import annotate, record_batch, struct
from bizgleaner.operators.relational import reuse

ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex")
INFERRED = "format"
END = ""
ORDINARY = "ordinary"

# A token that may be a credential: as long as the shortest access key.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

# Distinct example strings per kind from which its automaton is inferred, and their greatest
# length: longer ones, such as embedded files, are found by the patterns but teach no format.
EXAMPLES, LONGEST_EXAMPLE = 400, 256

_HEX_RUN = bytes(1 if chr(b) in "0123456789abcdef" else 0 for b in range(256))
_CLASSES = str.maketrans(
    "0123456789" + "abcdef" + "ghijklmnopqrstuvwxyz" + "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0" * 10 + "a" * 6 + "g" * 20 + "A" * 26
)


def pattern_spans(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of each pattern match, by start, then kind in the order of KINDS."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), m.end(), 0, m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1, m[0]) for m in ACCESS.finditer(text)]
    if b"\1" * 32 in text.encode("utf-8", "replace").translate(_HEX_RUN):
        found += [(m.start(), m.end(), 2, m[0]) for m in HEX.finditer(text)]
    return [(start, end, KINDS[kind], value) for start, end, kind, value in sorted(found)]


def other_tokens(text: str, taken: list[tuple[int, int, str, str]]) -> list[tuple[int, int, str]]:
    """Long tokens that overlap no span of ``taken`` (sorted by start)."""
    found, i, reach = [], 0, -1
    for m in CANDIDATE.finditer(text):
        while i < len(taken) and taken[i][0] < m.end():
            reach = max(reach, taken[i][1])
            i += 1
        if reach <= m.start():
            found.append((m.start(), m.end(), m[0]))
    return found


@dataclass
class State:
    """A state with how often strings pass it, end in it and leave it by each symbol."""

    passed: int = 0
    ended: int = 0
    left: dict[str, int] = field(default_factory=dict)
    to: dict[str, State] = field(default_factory=dict)


def _differ(a: int, n: int, b: int, m: int, alpha: float) -> bool:
    """Hoeffding's bound: the shares a/n and b/m can't come from one probability."""
    return abs(a / n - b / m) > math.sqrt(0.5 * math.log(2 / alpha)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))


def _compatible(red: State, blue: State, alpha: float) -> bool:
    pairs = [(red, blue)]
    while pairs:
        a, b = pairs.pop()
        if _differ(a.ended, a.passed, b.ended, b.passed, alpha):
            return False
        for symbol in a.left.keys() | b.left.keys():
            if _differ(a.left.get(symbol, 0), a.passed, b.left.get(symbol, 0), b.passed, alpha):
                return False
            if symbol in a.to and symbol in b.to:
                pairs.append((a.to[symbol], b.to[symbol]))
    return True


def _fold(red: State, blue: State) -> None:
    """Add the counts of the tree below ``blue`` to the automaton at ``red``."""
    pairs = [(red, blue)]
    while pairs:
        a, b = pairs.pop()
        a.passed += b.passed
        a.ended += b.ended
        for symbol, n in b.left.items():
            a.left[symbol] = a.left.get(symbol, 0) + n
            if symbol in a.to:
                pairs.append((a.to[symbol], b.to[symbol]))
            else:
                a.to[symbol] = b.to[symbol]


def infer_automaton(strings: list[str], alpha: float = 0.05) -> list[dict[str, tuple[float, int]]]:
    """Probabilistic automaton of the strings' character classes.

    Returned as a list of states ``{symbol: (log of its probability, next state)}``, the
    first being the start. The symbol ``END`` stands for the string's end, so its length is
    part of a format.
    """
    root = State()
    for string in strings:
        state = root
        state.passed += 1
        for symbol in string.translate(_CLASSES):
            state.left[symbol] = state.left.get(symbol, 0) + 1
            state = state.to.setdefault(symbol, State())
            state.passed += 1
        state.ended += 1
    kept, at = [root], 0
    while at < len(kept):
        for symbol, blue in list(kept[at].to.items()):
            if any(blue is k for k in kept):
                continue
            match = next((k for k in kept if _compatible(k, blue, alpha)), None)
            if match is None:
                kept.append(blue)
            else:
                kept[at].to[symbol] = match
                _fold(match, blue)
        at += 1
        if at == len(kept):  # folding may have hung new trees below states that were done
            known = {id(k) for k in kept}
            at = next((i for i, k in enumerate(kept) if any(id(s) not in known for s in k.to.values())), at)
    number = {id(k): i for i, k in enumerate(kept)}
    return [{s: (math.log(n / k.passed), number[id(k.to[s])]) for s, n in k.left.items()}
            | ({END: (math.log(k.ended / k.passed), i)} if k.ended else {}) for i, k in enumerate(kept)]


# Log probability of a symbol that a state has never seen: one of them makes a token untypical.
UNSEEN = math.log(1e-9)


def log_likelihood(automaton: list, string: str) -> float:
    """Mean log probability of a symbol of the string, its end included; an unseen symbol stays in its state."""
    total, state = 0.0, 0
    for symbol in (*string.translate(_CLASSES), END):
        p, state = automaton[state].get(symbol, (UNSEEN, state))
        total += p
    return total / (len(string) + 1)


@dataclass
class Formats:
    """Credential automata by kind, the ordinary one, and what scores a credential has.

    ``usual`` is the range of likelihoods in which nearly all examples of a kind lie, and
    ``least`` how much likelier than ordinary text an example is at least.
    """

    credentials: dict[str, list]
    usual: dict[str, tuple[float, float]]
    ordinary: list = field(default_factory=list)
    least: dict[str, float] = field(default_factory=dict)

    def likely(self, token: str) -> dict[str, float]:
        """The token's likelihood by each kind of which it is typical."""
        scores = {kind: log_likelihood(automaton, token) for kind, automaton in self.credentials.items()}
        return {kind: s for kind, s in scores.items() if self.usual[kind][0] <= s <= self.usual[kind][1]}

    def is_credential(self, token: str) -> bool:
        likely = self.likely(token)
        ordinary = log_likelihood(self.ordinary, token) if likely else 0.0
        return any(s - ordinary >= self.least[kind] for kind, s in likely.items())


def fit_formats(examples: dict[str, list[str]]) -> Formats | None:
    """Infer all automata. None without both sorts of examples.

    Ordinary tokens may hold credentials that no pattern found; those that are typical of a
    kind are left out of the ordinary automaton. Nine tenths of a kind's examples reach its
    ``least``, which is half a nat per symbol or more.
    """
    labelled = {k: sorted(v) for k, v in examples.items() if k != ORDINARY and len(v) >= 5}
    if not labelled:
        return None
    credentials, usual = {k: infer_automaton(v) for k, v in labelled.items()}, {}
    for kind, automaton in credentials.items():
        scores = sorted(log_likelihood(automaton, s) for s in labelled[kind])
        cut = len(scores) // 50
        usual[kind] = scores[cut], scores[-1 - cut]
    formats = Formats(credentials, usual)
    others = [s for s in sorted(examples.get(ORDINARY, ())) if not formats.likely(s)]
    if not others:
        return None
    formats.ordinary = infer_automaton(others)
    for kind, automaton in credentials.items():
        gains = sorted(log_likelihood(automaton, s) - log_likelihood(formats.ordinary, s) for s in labelled[kind])
        formats.least[kind] = max(0.5, gains[len(gains) // 10])
    return formats


def gather_examples(docs: DataFrame, text_col: str = "text", limit: int = EXAMPLES) -> dict[str, list[str]]:
    """At most ``limit`` distinct strings per kind, chosen by hash from all documents, none over 256 characters.

    Each task keeps the strings with the smallest hashes, so what is written is bounded
    by the number of tasks, and what reaches the driver by ``limit``.
    """
    import xxhash

    fields = {"kind": "string", "hash": "long", "value": "string"}

    def smallest(batches):
        best: dict[str, dict[str, int]] = {kind: {} for kind in (*KINDS, ORDINARY)}

        def trim(kind):
            best[kind] = dict(sorted(best[kind].items(), key=lambda x: (x[1], x[0]))[:limit])

        for batch in batches:
            for text in batch.column(0):
                text = text.as_py() or ""
                spans = pattern_spans(text)
                found = [(kind, value) for _, _, kind, value in spans]
                found += [(ORDINARY, token) for _, _, token in other_tokens(text, spans)]
                for kind, value in found:
                    if len(value) > LONGEST_EXAMPLE:
                        continue
                    best[kind][value] = xxhash.xxh64_intdigest(value.encode()) >> 1
                    if len(best[kind]) > 20 * limit:
                        trim(kind)
        for kind in best:
            trim(kind)
        rows = [(kind, h, value) for kind, values in best.items() for value, h in values.items()]
        yield record_batch(fields, list(zip(*rows)) or [[], [], []])

    found = reuse(docs.select(F.col(text_col)).mapInArrow(smallest, struct(fields)), "secret-examples")
    return {
        kind: [r.value for r in found.where(F.col("kind") == kind).select("hash", "value").distinct()
               .orderBy("hash", "value").limit(limit).collect()]
        for kind in (*KINDS, ORDINARY)
    }


def _finder(formats: Formats | None):
    """The function from a text to its spans, as :func:`find_secrets` returns them."""

    def spans(text: str | None) -> list[str]:
        known = pattern_spans(text or "")
        found = [(start, KINDS.index(kind), kind, end) for start, end, kind, _ in known]
        if formats:
            found += [(start, len(KINDS), INFERRED, end) for start, end, token in other_tokens(text or "", known)
                      if formats.is_credential(token)]
        return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]

    return spans


def find_secrets(docs: DataFrame, text_col: str = "text", formats: Formats | None = None,
                 examples: int = EXAMPLES, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``secret_spans``: ``kind:start:end`` of every secret in the whole text.

    Spans are in code points, end exclusive, ordered by start and then by kind (assign,
    access, hex, format). Pattern spans may overlap; a ``format`` span, one that only the
    inferred automata found, overlaps none of them. Without ``formats`` the automata are
    inferred from ``docs`` itself first. Null and empty texts have no spans. Every row is
    judged on its own, so repeated rows get equal results.
    """
    formats = formats or fit_formats(gather_examples(docs, text_col, examples))

    def prepare():
        spans = _finder(formats)
        return lambda texts: [[spans(text) for text in texts]]

    return annotate(docs, text_col, {"secret_spans": "strings"}, prepare, keep_text)


def redact(text: str, spans: list[str]) -> str:
    """The text with each secret replaced by ``[secret]``; overlapping spans become one."""
    merged: list[list[int]] = []
    for start, end in sorted(tuple(map(int, s.split(":")[1:])) for s in spans):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    parts, done = [], 0
    for start, end in merged:
        parts += [text[done:start], "[secret]"]
        done = end
    return "".join(parts) + text[done:]


def redact_secrets(docs: DataFrame, text_col: str = "text", examples: int = EXAMPLES) -> DataFrame:
    """``docs`` with every secret in the text replaced by ``[secret]``.

    Rows, other columns and texts without secrets stay as they are, null texts included.
    """
    formats = fit_formats(gather_examples(docs, text_col, examples))

    def prepare():
        spans = _finder(formats)
        return lambda texts: [[text and redact(text, spans(text)) for text in texts]]

    return annotate(docs, text_col, {text_col: "string"}, prepare).select(*[F.col(f"`{c}`") for c in docs.columns])
