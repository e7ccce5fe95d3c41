"""Judging web addresses by rules on hosts and paths, and by a weighted vocabulary.

An Aho-Corasick automaton finds all terms in one pass over the whole address, with its query and fragment. A term
counts only between characters other than letters and digits. One strict term, or several different soft ones, reject the address.
Rules come first: the longest that fits decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

#: Terms in English, Spanish, French and German. Weight 1 rejects alone; the soft ones are those that honest pages seldom combine.
STRICT_TERMS = tuple(
    "1xbet adult camgirl camgirls casino cialis escort escortes escorts hentai keygen keygens milf onlyfans porn pornhub porno pornos putas sexcam sexcams "
    "sexshop sexvideos spam viagra warez xvideos xxx".split()
)
SOFT_TERMS = tuple(
    "ads apuestas bet bets betting bingo bonos bonus cheap free gambling gewinnspiel gratis gratuit jackpot kostenlos loan loans loteria lotto nackt nude nudes "
    "paris-sportifs payday pills poker prestamos roulette ruleta sex sexe sexo slots torrent torrents track wetten win".split()
)
VOCABULARY = {term: 1.0 for term in STRICT_TERMS} | {term: 0.5 for term in SOFT_TERMS}

#: Terms and rules are sent to every task, so their number is limited.
MOST_ENTRIES = 1_000_000
_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "page_id long, host string, path string, rule string, verdict string, terms array<string>"


def split_url(url: str | None) -> tuple[str, str]:
    """Host, in lower case, and path of an address; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    for stop in "?#":
        rest = rest.partition(stop)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_ASCII_LOWER), slash + path


class UrlJudge:
    def __init__(self, rules: Iterable[tuple[str, str, str]], vocabulary: dict[str, float]):
        """``rules``: host, beginning of the path, verdict. ``vocabulary``: weight of each term in lower case."""
        self.rules: dict[str, list[tuple[str, str]]] = {}
        for host, path, verdict in rules:
            self.rules.setdefault(host, []).append((path, verdict))
        self.terms = ahocorasick.Automaton()
        for term, weight in vocabulary.items():
            self.terms.add_word(term, (term, weight))
        self.terms.make_automaton()

    def rule(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule for the host or a domain above it whose path the address's begins with."""
        best, verdict, domain = None, None, host
        while domain:
            for start, says in self.rules.get(domain, ()):
                if path.startswith(start) and (best is None or len(domain + start) > len(best)):
                    best, verdict = domain + start, says
            domain = domain.partition(".")[2]
        return best, verdict

    def hits(self, address: str) -> dict[str, float]:
        """The terms that stand alone in the address, each once, with their weights."""
        found = {}
        for end, (term, weight) in self.terms.iter(address) if len(self.terms) else ():
            start = end + 1 - len(term)
            if not (start and address[start - 1].isalnum() or address[end + 1 : end + 2].isalnum()):
                found[term] = weight
        return found


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = (), vocabulary: dict[str, float] = VOCABULARY) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, the deciding ``rule`` or null, ``verdict`` (allow or block) and the ``terms`` found.

    Needs ``page_id`` and ``url``. Null, empty and malformed addresses have no host, so only terms can block them; repeated rows stay.
    """
    rules = list(rules)
    if len(rules) + len(vocabulary) > MOST_ENTRIES:
        raise ValueError(f"more than {MOST_ENTRIES} rules and terms: block listed hosts with a join instead")

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = UrlJudge(rules, vocabulary)
        for batch in batches:
            rows = []
            for url in batch["url"].to_pylist():
                host, path = split_url(url)
                rule, verdict = judge.rule(host, path)
                terms = judge.hits((url or "").translate(_ASCII_LOWER))
                rows.append((host, path, rule, verdict or ("block" if sum(terms.values()) >= 1 else "allow"), sorted(terms)))
            columns = [list(x) for x in zip(*rows, strict=True)] or [[]] * 5
            kinds = [pa.string()] * 4 + [pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], *(pa.array(x, k) for x, k in zip(columns, kinds, strict=True))], ["page_id", "host", "path", "rule", "verdict", "terms"])

    return pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url").mapInArrow(judged, SCHEMA)
