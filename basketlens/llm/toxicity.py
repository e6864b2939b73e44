"""Score texts for toxicity with a weighted finite-state grammar over clauses.

A clause is read as a string of word classes: insults, threats, targets,
negations and verbs of reported speech.  Small transducers rewrite that string
one after another (reported speech, negation, target), and each insult or
threat then counts as much as its last symbol says.  The insults and the
weights are learned from labelled texts; the other classes are short lists.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.staging import Stages

# Words of each class, in lower case: English, French, German and Spanish.
THREATS = [
    "kill", "hurt", "destroy", "punch", "stab", "shoot", "burn", "beat", "strangle", "murder",
    "tuer", "tuerai", "frapper", "frapperai", "brûler", "brûlerai", "détruire", "détruirai", "poignarder", "étrangler",
    "töten", "töte", "umbringen", "schlagen", "schlage", "erstechen", "erschießen", "verbrennen", "erwürgen", "ermorden",
    "matar", "mataré", "golpear", "golpearé", "quemar", "quemaré", "destruir", "destruiré", "apuñalar", "estrangular"]
TARGETS = [
    "you", "your", "yourself", "u", "he", "him", "she", "her", "they", "them", "people", "everyone",
    "tu", "te", "toi", "vous", "il", "elle", "ils", "elles", "lui", "eux",
    "du", "dich", "dir", "ihr", "euch", "er", "ihn", "ihm", "sie", "ihnen",
    "tú", "ti", "usted", "ustedes", "él", "ella", "ellos", "ellas"]
NEGATIONS = [
    "not", "never", "no", "isn't", "aren't", "don't", "won't", "wasn't", "cannot", "can't",
    "pas", "jamais", "aucun", "aucune", "nicht", "nie", "niemals", "kein", "keine", "keinen", "nunca", "jamás", "ningún", "tampoco"]
REPORTS = [
    "said", "says", "wrote", "writes", "claimed", "claims", "quoted", "reported", "alleged", "called",
    "dit", "écrit", "affirme", "affirmé", "déclaré", "prétend", "sagte", "sagt", "schrieb", "schreibt", "behauptet", "behauptete",
    "dijo", "dice", "escribió", "afirma", "afirmó", "declaró"]

# How much an insult or threat counts by its symbol after all transducers.
FACTORS = {"I": 1.0, "D": 1.5, "T": 0.0, "K": 1.5, "x": 0.0}
# Counts the texts with a directed threat; no word or stem has a space.
THREAT_ENTRY = "a threat"
SHORTEST_STEM, LONGEST_STEM = 3, 8
CLAUSE_ENDS = ".!?;:\n"

_WORD = re.compile(r"\w+(?:'\w+)?")
_CLAUSE_END = re.compile(f"[{CLAUSE_ENDS}]")
_REPORTED = re.compile(r"R.*", re.S)
_DENIED = re.compile(r"N[^IT]{0,2}[IT]")
_DIRECTED = re.compile(r"Y[^IT]{0,3}[IT]|[IT][^IT]{0,2}Y")


def read_clause(symbols: str) -> str:
    """Rewrite a clause's word classes: reported or denied words become ``x``, directed ones ``D`` or ``K``."""
    symbols = _REPORTED.sub(lambda m: m[0].translate({73: "x", 84: "x"}), symbols)
    symbols = _DENIED.sub(lambda m: m[0][:-1] + "x", symbols)
    return _DIRECTED.sub(lambda m: m[0].translate({73: "D", 84: "K"}), symbols)


@dataclass(frozen=True)
class Grammar:
    """Insults with their weights (log-odds); an entry ending in ``$`` is a whole word, else a stem."""

    insults: dict[str, float] = field(default_factory=dict)
    prior: float = -2.0
    threat: float = 3.0

    @cached_property
    def _classes(self) -> dict[str, str]:
        lists = (("T", THREATS), ("Y", TARGETS), ("N", NEGATIONS), ("R", REPORTS))
        return {word: symbol for symbol, words in lists for word in words}

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Finds the insults and threats of a text in one pass, inside other words too."""
        automaton = ahocorasick.Automaton()
        for entry in [*self.insults, *THREATS]:
            automaton.add_word(entry.removesuffix("$"), len(entry.removesuffix("$")))
        automaton.make_automaton()
        return automaton

    def weight(self, word: str) -> float:
        """The largest weight of the entries that fit a word; 0 if it isn't an insult."""
        stems = (word[:n] for n in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1))
        return max((self.insults.get(e, 0.0) for e in (word + "$", *stems)), default=0.0)

    def evidence(self, text: str) -> float:
        """The sum of what the matched clauses of a text weigh."""
        text = text.lower()
        total, end = 0.0, 0
        for last, size in self._automaton.iter(text):
            if last < end or (last >= size and _WORD.match(text[last - size])):
                continue
            # A clause begins after the last end of one before the hit, and no earlier than the clause before.
            start = max(end, *(text.rfind(mark, end, last) + 1 for mark in CLAUSE_ENDS))
            stop = _CLAUSE_END.search(text, last)
            end = stop.start() if stop else len(text)
            total += self._clause(_WORD.findall(text, start, end))
        return total

    def _clause(self, words: list[str]) -> float:
        weights = {i: w for i, word in enumerate(words) if (w := self.weight(word))}
        classes = "".join("I" if i in weights else self._classes.get(word, "o") for i, word in enumerate(words))
        return sum(FACTORS[symbol] * weights.get(i, self.threat)
                   for i, symbol in enumerate(read_clause(classes)) if symbol in FACTORS)

    def score(self, text: str) -> float:
        """Chance that a text is toxic, from 0 to 1."""
        return 1 / (1 + math.exp(-min(self.prior + self.evidence(text), 50.0)))


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each word (marked ``$``) and word stem occurs, and a directed threat; the empty entry is in all."""
    threats = Grammar()
    for batch in batches:
        counts = (Counter(), Counter())
        for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text")):
            text = text.as_py() or ""
            words = set(_WORD.findall(text.lower()))
            entries = {word + "$" for word in words}
            if threats.evidence(text) > 0:
                entries.add(THREAT_ENTRY)
            for size in range(SHORTEST_STEM, LONGEST_STEM + 1):
                entries |= {word[:size] for word in words if len(word) >= size}
            counts[toxic].update(entries | {""})
        names = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(
            pa.array([counts[toxic][name] for name in names], pa.int64()) for toxic in (1, 0))], names=["entry", "toxic", "clean"])


def fit_grammar(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                max_texts: int = 20_000) -> Grammar:
    """Learn insults from labelled texts.

    At most about ``max_texts`` labelled keys are used, drawn by a hash of the
    key, so the sample can be broadcast.  A key labelled more than once counts
    as toxic if half of its labels say so; NULL keys and labels are ignored.

    An entry is kept if over 20 times as many toxic as clean texts hold it, and
    more than chance explains even for the luckiest of all entries.  Of a word and its stems,
    the shortest is kept that no longer one replaces.  Threats get their weight in
    the same way, and none if the labels don't tell.  Without labels the grammar
    knows threats only.
    """
    marked = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(
        (F.avg(label) >= 0.5).cast("int").alias("toxic"))
    share = F.lit(float(max_texts) / max(marked.count(), 1))
    marked = marked.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000)
    sample = docs.select(docs[key].alias("key"), docs[text].alias("text")).join(
        F.broadcast(marked.withColumnRenamed(key, "key")), "key")
    counts = Stages(docs, "toxicity").put(
        sample.select("toxic", "text").mapInArrow(_count_entries, "entry string, toxic bigint, clean bigint")
        .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    total = counts.where("entry = ''").first()
    if total is None or not total["toxic"] or not total["clean"]:
        return Grammar()
    toxic, clean = total["toxic"], total["clean"]
    base = math.log(toxic / (toxic + clean))
    # Log-likelihood of the share of toxic texts among those with the entry, against the share among all.
    t, c = F.col("toxic"), F.col("clean")
    gain = (t * (F.log(t / (t + c)) - base) + F.when(c > 0, c * (F.log(c / (t + c)) - math.log(clean / (toxic + clean))))
            .otherwise(0.0))
    telling = counts.where((F.col("entry") != "") & (t > 20 * c) & (gain > math.log(toxic + clean) + 8))
    found = {r["entry"]: (r["toxic"], r["clean"]) for r in telling.toLocalIterator()}

    def weight(t_here: int, c_here: int) -> float:
        return math.log((t_here + 0.5) / (toxic + 1)) - math.log((c_here + 0.5) / (clean + 1))

    threats = found.pop(THREAT_ENTRY, None)
    kept: dict[str, float] = {}
    for entry in sorted(found, key=lambda e: (len(e.rstrip("$")), e.endswith("$"), e)):
        t_here, c_here = found[entry]
        stem = entry.rstrip("$")
        covered = any(stem[:n] in kept for n in range(SHORTEST_STEM, len(stem) + 1))
        longer = [stem + "$"] if entry == stem else []
        longer += [e for e in found if entry == stem and len(e) > len(stem) and e.startswith(stem)]
        if not covered and not any(found.get(e, (0,))[0] >= 0.95 * t_here for e in longer):
            kept[entry] = weight(t_here, c_here)
    return Grammar(kept, math.log(toxic / clean), weight(*threats) / FACTORS["K"] if threats else 0.0)


def score_toxicity(docs: DataFrame, grammar: Grammar, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) to every row.

    Whole texts are read; a NULL or empty one gets the score of a text without
    insults.  Rows stay as they are, repeated ones too; columns with the added
    names are replaced.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(grammar.score).astype("float64")

    return docs.withColumn("score", score(F.coalesce(docs[text], F.lit("")))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
