"""Resolving free-text locations to labels with a prioritized rule table.

A rule table has the columns ``priority, tier, kind, term, label``.  A rule
matches text ``x`` when

* kind ``suffix``: ``x`` contains a comma and its last comma-separated token
  (trailing empty tokens dropped, characters up to U+0020 trimmed) equals
  ``term`` exactly, case included;
* kind ``contains``: ``lower(x)`` contains ``lower(term)`` literally.

The matching rule with the lowest priority wins; text that no rule matches
keeps its own value.

Two physical strategies give the same answer:

* :class:`RuleSet` turns the few hundred built-in rules into one expression
  that looks for all terms at once.  It runs per row and needs no join and no
  shuffle.
* Supplied rule tables, of any size, are matched with equi-joins (suffix token
  = term, and text n-gram = term) by :func:`winning_rules`.  They are never
  brought to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geocount.functions.location import fold, suffix_token
from geocount.gazetteer import RULE_SCHEMA, default_rule_rows

RULE_COLUMNS = ("priority", "tier", "kind", "term", "label")
SUFFIX = "suffix"
CONTAINS = "contains"


class RuleTableError(ValueError):
    """Raised when a rule table fails validation.

    ``failures`` is the table of every failing row and reason, where the rule
    table could be read at all; the message counts them and shows a few.
    """

    def __init__(self, message: str, failures: DataFrame | None = None):
        super().__init__(message)
        self.failures = failures


@dataclass(frozen=True)
class Rule:
    priority: int
    tier: str
    kind: str
    term: str
    label: str


def rule_table_failures(rules: DataFrame) -> DataFrame:
    """Every invalid rule with its reason, one row per failing rule and reason.

    Reasons: ``null_priority``, ``repeated_priority``, ``bad_kind``,
    ``empty_term``, ``empty_label`` and ``unmatchable_suffix`` (a suffix term
    holding a comma or starting or ending with a character up to U+0020,
    which can never equal a trimmed token).  A clean table gives no rows.
    """
    missing = [c for c in RULE_COLUMNS if c not in [x.lower() for x in rules.columns]]
    if missing:
        raise RuleTableError(f"rule table lacks the column(s) {', '.join(missing)}")
    r = rules.select(*[F.col(c) for c in RULE_COLUMNS])
    repeated = r.groupBy("priority").agg(F.count(F.lit(1)).alias("_same_priority"))
    r = r.join(repeated, "priority", "left")
    checks = [
        ("null_priority", F.col("priority").isNull()),
        ("repeated_priority", F.col("priority").isNotNull() & (F.col("_same_priority") > 1)),
        ("bad_kind", ~F.coalesce(F.col("kind").isin(SUFFIX, CONTAINS), F.lit(False))),
        ("empty_term", F.col("term").isNull() | (F.length("term") == 0)),
        ("empty_label", F.col("label").isNull() | (F.length("label") == 0)),
        (
            "unmatchable_suffix",
            F.coalesce(
                (F.col("kind") == SUFFIX)
                & (
                    (F.instr("term", ",") > 0)
                    | F.col("term").rlike(r"\A[\x00-\x20]")
                    | F.col("term").rlike(r"[\x00-\x20]\z")
                ),
                F.lit(False),
            ),
        ),
    ]
    reasons = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return (
        r.select("priority", "term", F.explode(F.array_compact(reasons)).alias("reason"))
        .select(
            F.col("priority").cast("int").alias("priority"),
            F.col("term").cast("string").alias("term"),
            "reason",
        )
    )


def checked_rules(rules: DataFrame) -> DataFrame:
    """The rule columns of a valid rule table; a table with any invalid row is refused."""
    failures = rule_table_failures(rules)
    shown = failures.limit(10).collect()
    if shown:
        examples = ", ".join(f"{f.priority}:{f.term!r}:{f.reason}" for f in shown)
        raise RuleTableError(f"rule table has {failures.count()} invalid entries, such as {examples}", failures)
    return rules.select(*RULE_COLUMNS)


class RuleSet:
    """A few hundred rules compiled into column expressions."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules: tuple[Rule, ...] = tuple(sorted(rules, key=lambda r: r.priority))

    @classmethod
    def default(cls) -> "RuleSet":
        """The built-in gazetteer of 449 rules."""
        return cls(Rule(*row) for row in default_rule_rows())

    def to_dataframe(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(r.priority, r.tier, r.kind, r.term, r.label) for r in self.rules], RULE_SCHEMA
        )

    def priority_sql(self, token: str, folded: str) -> str:
        """SQL text of the winning rule's priority, or null.

        The text is searched for all ``contains`` terms at once: one pattern
        gives, at every position, the first term in order of precedence that
        begins there.  Terms are data to this expression, not code, so its
        generated code stays small however many rules there are and however
        often a plan repeats it.
        """
        first: dict[str, dict[str, int]] = {SUFFIX: {}, CONTAINS: {}}
        for rule in self.rules:
            first[rule.kind].setdefault(rule.term if rule.kind == SUFFIX else rule.term.lower(), rule.priority)
        found = ["CAST(NULL AS INT)", "CAST(NULL AS INT)"]
        if first[SUFFIX]:
            found.append(f"try_element_at({_priority_map(first[SUFFIX])}, {token})")
        if first[CONTAINS]:
            terms = f"regexp_extract_all({folded}, {sql_literal(_any_term(first[CONTAINS]))}, 1)"
            found.append(f"array_min(transform({terms}, term -> try_element_at({_priority_map(first[CONTAINS])}, term)))")
        return f"least({', '.join(found)})"

    def lookup_sql(self) -> str:
        """SQL text of a literal map from priority to (priority, tier, label)."""
        if not self.rules:
            return "CAST(map() AS MAP<INT, STRUCT<priority: INT, tier: STRING, label: STRING>>)"
        entries = ", ".join(
            f"{r.priority}, named_struct('priority', {r.priority}, 'tier', {sql_literal(r.tier)}, 'label', {sql_literal(r.label)})"
            for r in self.rules
        )
        return f"map({entries})"

    def annotate(self, df: DataFrame, location: str = "location", into: str = "rule") -> DataFrame:
        """Add a struct column ``into`` = (priority, tier, label) of the winning rule, or null."""
        token_col, folded_col, priority_col = f"__{into}_token", f"__{into}_folded", f"__{into}_priority"
        staged = df.withColumn(token_col, suffix_token(location)).withColumn(folded_col, fold(location))
        staged = staged.withColumn(priority_col, F.expr(self.priority_sql(f"`{token_col}`", f"`{folded_col}`")))
        winner = F.expr(f"try_element_at({self.lookup_sql()}, `{priority_col}`)")
        return staged.withColumn(into, winner).drop(token_col, folded_col, priority_col)


def _priority_map(priorities: dict[str, int]) -> str:
    """SQL text of a literal map from term to priority."""
    return f"map({', '.join(f'{sql_literal(term)}, {priority}' for term, priority in priorities.items())})"


def _any_term(terms: Iterable[str]) -> str:
    """A pattern that captures, without consuming text, the first of ``terms`` that begins at a position.

    Terms are grouped by their first character, so that few are tried.
    """
    groups: dict[str, list[str]] = {}
    for term in terms:
        groups.setdefault(term[0], []).append(_escape(term[1:]))
    return f"(?=({'|'.join(f'{_escape(start)}(?:{"|".join(rest)})' for start, rest in groups.items())}))"


def _escape(text: str) -> str:
    return "".join(c if c.isalnum() or ord(c) > 127 else f"\\{c}" for c in text)


def sql_literal(text: str) -> str:
    """A Spark SQL string literal for ``text`` (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def resolved(rule_col: str, location: str) -> Column:
    """The resolved value: the winning rule's label, else the text unchanged."""
    return F.coalesce(F.col(f"{rule_col}.label"), F.col(location))


def annotate(
    df: DataFrame,
    location: str = "location",
    rules: DataFrame | RuleSet | None = None,
    into: str = "rule",
) -> DataFrame:
    """Add the winning rule struct (priority, tier, label) to every row of ``df``.

    ``rules`` may be a :class:`RuleSet`, None for the default rules, or a rule
    table of any size, which is validated and then matched with joins.
    """
    if isinstance(rules, DataFrame):
        return annotate_by_join(df, checked_rules(rules), location, into)
    return (rules or RuleSet.default()).annotate(df, location, into)


def annotate_by_join(
    df: DataFrame, rules: DataFrame, location: str = "location", into: str = "rule", whole_words: bool = False
) -> DataFrame:
    """:func:`annotate` with the valid rule table ``rules``; see :func:`winning_rules`.

    Only distinct texts are matched.  Give ``df`` one row per text where you
    can: a text that many rows hold makes the join back uneven.
    """
    texts = df.select(F.col(location).alias("location")).where(F.col("location").isNotNull()).distinct()
    winners = winning_rules(texts, rules, whole_words).select(
        F.col("location").alias(f"__{into}_text"), F.struct("priority", "tier", "label").alias(into)
    )
    return df.join(winners, F.col(location) == F.col(f"__{into}_text"), "left").drop(f"__{into}_text")


def contains_matches(texts: DataFrame, rules: DataFrame, location: str = "location", whole_words: bool = False) -> DataFrame:
    """Every (text, contains rule) pair where ``lower(term)`` occurs in ``lower(text)``.

    Each text is cut into its substrings whose lengths occur among the
    lower-cased terms, and these n-grams are equi-joined with the terms.  With
    ``whole_words`` only substrings without a letter or digit just before or
    after them count.  The set of term lengths is bounded by the longest term,
    so it is brought to the driver; texts and rules themselves stay distributed.

    Returns ``location`` plus the rule columns.
    """
    r = rules.where(F.col("kind") == CONTAINS).select(*RULE_COLUMNS).withColumn("_key", F.lower("term"))
    t = texts.select(F.col(location).alias("location")).where(F.col("location").isNotNull())
    lengths = sorted(
        row[0] for row in r.select(F.length("_key").alias("n")).where(F.col("n") > 0).distinct().collect()
    )
    if not lengths:
        return t.join(r, F.lit(False)).drop("_key")
    # All overlapping n-grams of one length come from one regex pass over the
    # lower-cased text (a lookahead capture at every position), which stays
    # linear in the text length even for long texts.
    before, after = (r"(?<![\p{L}\p{Nd}])", r"(?![\p{L}\p{Nd}])") if whole_words else ("", "")
    lowered = t.select("location", F.lower("location").alias("_lx"))
    per_length = [
        F.regexp_extract_all(F.col("_lx"), F.lit(f"(?s){before}(?=(.{{{n}}}){after})"), 1) for n in lengths
    ]
    grams = lowered.select("location", F.explode(F.flatten(F.array(*per_length))).alias("_key"))
    # Duplicates are removed from the join's result, which is much smaller
    # than the n-grams: it keeps only those equal to a term.
    return grams.join(r, "_key").drop("_key").distinct()


def suffix_matches(texts: DataFrame, rules: DataFrame, location: str = "location") -> DataFrame:
    """Every (text, suffix rule) pair, joining the text's suffix token with the term."""
    r = rules.where(F.col("kind") == SUFFIX).select(*RULE_COLUMNS)
    t = texts.select(F.col(location).alias("location")).where(F.col("location").isNotNull())
    return (
        t.withColumn("_key", suffix_token("location"))
        .where(F.col("_key").isNotNull())
        .join(r, F.col("_key") == F.col("term"))
        .drop("_key")
    )


def match_all(texts: DataFrame, rules: DataFrame, location: str = "location", whole_words: bool = False) -> DataFrame:
    """Every (text, rule) pair where the rule matches, found with equi-joins only.

    ``texts`` should hold distinct texts.  No text is compared with a rule
    unless their join keys are equal, so neither side needs to be broadcast
    and the rule table may be of any size.

    Returns ``location, priority, tier, kind, term, label``.
    """
    return suffix_matches(texts, rules, location).unionByName(contains_matches(texts, rules, location, whole_words))


def winning_rules(texts: DataFrame, rules: DataFrame, whole_words: bool = False) -> DataFrame:
    """The winning rule of each distinct ``location`` of ``texts`` that any rule matches.

    The lowest priority wins.  With ``whole_words``, contains rules match whole
    words only and the longest term wins, ties going to the lowest priority.

    Returns ``location, priority, tier, label``.
    """
    length = F.length("term") if whole_words else F.lit(0)
    found = match_all(texts, rules, whole_words=whole_words).select(
        "location", F.struct((-length).alias("order"), F.col("priority").cast("int").alias("priority"), "tier", "label").alias("rule")
    )
    return found.groupBy("location").agg(F.min("rule").alias("rule")).select("location", "rule.priority", "rule.tier", "rule.label")
