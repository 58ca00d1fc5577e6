"""Find secrets in texts: credentials by their form, and parts of credentials that occur together.

Some forms are a secret by themselves: an assignment to a name like ``password``, an access key with a
known prefix, a long hexadecimal string. Others mean nothing alone: an account name, a random-looking
string, a service address. These weak parts are linked: if an identifier and a secret part, or a secret
part and an address, stand within ``SCOPE`` characters of each other (with no blank line between), both
are reported. An access key or an assignment counts as an identifier or a secret for the parts around it.
One value never counts as both identifier and secret. Within an address only a password before its host and
random values of query parameters named like a key are secret parts, which the address then completes; paths,
file names and product names are none. Redaction takes out the secrets and leaves addresses readable.

A null text is read as empty; texts without secrets give zero counts and an empty list. Spans count
characters, end exclusive. Repeated rows give equal results, and an empty table gives an empty one. A scan reads
only ``doc_id`` and ``text``, so other columns may have any name; redaction changes ``text`` and ``n_chars`` alone.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hearth.llm.batches import map_texts, rewrite_rows
from hearth.sources.tables import load

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Order of kinds for spans that start together.
KINDS = ("assign", "access", "hex", "identifier", "random", "endpoint")
LEAST_ASSIGNED = 8
#: Characters between complementary parts, at most.
SCOPE = 200
REDACTED = "[REDACTED]"

IDENTIFIER = re.compile(r"""(?<![A-Za-z0-9])(?<!secret_)(?:user(?:name)?|login|account(?:_id|_?name)?|client_?id|access_?key(?:_id)?)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]{3,})""", re.ASCII | re.IGNORECASE)
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])")
ENDPOINT = re.compile(r"\b(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s\"'<>]+|\b\d{1,3}(?:\.\d{1,3}){3}:\d{2,5}\b", re.ASCII)
#: Where an address carries a secret: the password before its host, or a query parameter named like a key.
PASSWORD = re.compile(r"://[^\s/?#@:]*:([^\s/?#@]{3,})@")
KEY_PARAMETER = re.compile(r"[?&#;][A-Za-z0-9_-]*(?:key|token|secret|sig|signature|password|credential|auth|code)=([^\s&#;]+)", re.IGNORECASE)
#: Stretches that names are made of: a word, an acronym or a number.
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
#: Parts that complete each other.
COMPLEMENTS = {"identifier": ("random", "assign", "hex"), "random": ("identifier", "access", "endpoint"), "endpoint": ("random", "assign", "hex")}

Span = tuple[int, int, str]


def _looks_random(text: str) -> bool:
    """Whether the longest stretch without a separator mixes digits and letters of both cases more often than names do."""
    piece = max(re.split(r"[-_+/=]", text), key=len)
    if len(piece) < 12 or not (re.search("[0-9]", piece) and re.search("[A-Z]", piece) and re.search("[a-z]", piece)):
        return False
    return len(piece) <= 2.5 * len(NAME_PART.findall(piece))


def _secrets_in(address: re.Match) -> list[Span]:
    found = [m.span(1) for m in PASSWORD.finditer(address[0])]
    found += [m.span(1) for m in KEY_PARAMETER.finditer(address[0]) if _looks_random(m[1])]
    return [(address.start() + start, address.start() + end, "random") for start, end in found]


def strong_spans(text: str, lowered: str) -> list[Span]:
    """Secrets by their form alone. ``lowered`` is the text in lower case, for a quick look at names."""
    found: list[Span] = []
    if any(name in lowered for name in ("passw", "secret", "token", "apikey", "api_key")):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return found


def weak_parts(text: str, lowered: str) -> list[Span]:
    """Parts that are a secret only together."""
    found: list[Span] = []
    if any(name in lowered for name in ("user", "login", "account", "client", "access")):
        found += [(m.start(1), m.end(1), "identifier") for m in IDENTIFIER.finditer(text)]
    addresses = list(ENDPOINT.finditer(text)) if ":" in text else []
    opens = [m.start() for m in addresses]
    for m in RANDOM.finditer(text):
        at = bisect_left(opens, m.end()) - 1
        if _looks_random(m[0]) and (at < 0 or addresses[at].end() <= m.start()):
            found.append((m.start(), m.end(), "random"))
    for address in addresses:
        found += [(address.start(), address.end(), "endpoint"), *_secrets_in(address)]
    return found


def link_parts(text: str, strong: list[Span], weak: list[Span], scope: int = SCOPE) -> list[Span]:
    """The weak parts that have a complementary part within their scope.

    An interval join on sorted starts: each part looks only at parts whose spans, widened by ``scope``,
    can meet its own. Parts inside a strong secret belong to it and are left out.
    """
    strong = sorted(strong)
    begins = [s[0] for s in strong]
    longest = max((s[1] - s[0] for s in strong), default=0)

    def inside(part: Span) -> bool:
        low = bisect_left(begins, part[0] - longest)
        return any(s[0] < part[1] and part[0] < s[1] for s in strong[low : bisect_left(begins, part[1])])

    weak = [part for part in weak if not inside(part)]
    by_kind: dict[str, list[Span]] = {}
    for part in sorted(strong + weak):
        by_kind.setdefault(part[2], []).append(part)
    starts = {kind: [p[0] for p in parts] for kind, parts in by_kind.items()}
    lengths = {kind: max(p[1] - p[0] for p in parts) for kind, parts in by_kind.items()}

    def completed(part: Span) -> bool:
        for kind in COMPLEMENTS[part[2]]:
            if kind in starts:
                low = bisect_left(starts[kind], part[0] - scope - lengths[kind])
                for other in by_kind[kind][low : bisect_left(starts[kind], part[1] + scope)]:
                    if "endpoint" not in (part[2], kind) and other[0] < part[1] and part[0] < other[1]:
                        continue
                    gap = text[min(part[1], other[1]) : max(part[0], other[0])]
                    if len(gap) <= scope and "\n\n" not in gap:
                        return True
        return False

    return [part for part in weak if completed(part)]


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """Strong secrets and linked weak parts of a text, each in order of start and kind."""
    if not text:
        return [], []
    lowered = text.lower()
    strong = strong_spans(text, lowered)
    weak = weak_parts(text, lowered)
    rank = lambda s: (s[0], KINDS.index(s[2]), s[1])
    return sorted(strong, key=rank), sorted(link_parts(text, strong, weak), key=rank) if weak else []


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def redact(text: str | None) -> str | None:
    """The text with every secret and its identifier replaced; a text without one is returned as it is."""
    strong, linked = find_secrets(text)
    hidden = sorted(strong + [span for span in linked if span[2] != "endpoint"])
    if not hidden:
        return text
    out, at = [], 0
    for start, end, _ in hidden:
        if start >= at:
            out += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: number of secrets of each kind and where all of them are."""

    def judge(texts: pa.Array) -> dict[str, list]:
        rows = []
        for text in texts:
            strong, linked = find_secrets(text.as_py())
            kinds = [s[2] for s in strong]
            merged = sorted(strong + linked, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
            rows.append((kinds.count("assign"), kinds.count("access"), kinds.count("hex"), len(linked),
                         hashlib.sha256(_written(strong).encode()).hexdigest(), _written(merged)))
        return dict(zip(("n_assign", "n_access", "n_hex", "n_linked", "base_sha256", "spans"), map(list, zip(*rows))))

    return map_texts(docs, judge, "n_assign long, n_access long, n_hex long, n_linked long, base_sha256 string, spans string")


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets replaced in ``text`` and ``n_chars`` counted anew where a text changed."""

    def change(batch: pa.RecordBatch) -> pa.RecordBatch:
        old = batch.column("text").to_pylist()
        new = [redact(text) for text in old]
        names = batch.schema.names
        out = batch.set_column(names.index("text"), batch.schema.field("text"), pa.array(new, batch.schema.field("text").type))
        if "n_chars" in names:
            field = batch.schema.field("n_chars")
            counts = [n if a is b else len(b) for n, a, b in zip(batch.column("n_chars").to_pylist(), old, new)]
            out = out.set_column(names.index("n_chars"), field, pa.array(counts, field.type))
        return out

    return rewrite_rows(docs, change)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every document."""
    return scan_secrets(load(spark, tables_dir, "documents"))
