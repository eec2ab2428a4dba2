"""Document fingerprints by SpotSigs (Theobald, Siddharth and Paepcke, 2008), in built-in functions only.

Articles and auxiliary verbs are frequent in prose and rare in menus and advertisements. Each such *anchor*, with
the chain of content words that follows it, makes a *spot signature*, so the set of signatures describes a page's
prose and ignores its frame. Sets are compared by Jaccard similarity, which is at most the ratio of their sizes:
sets are therefore partitioned by size, and only those in the same or neighbouring partitions can match.

Words are runs of letters and digits, in lower case. So that lists, code and other languages have spots too, a fixed
share of all content words, chosen by their hash, also start chains. Whether a word does depends on nothing but the
word, so an edit changes only the signatures near it, in texts of any length. A text without any spot is signed by
all its words together, and a null or wordless one has the empty set. No rows give no rows.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    col,
    concat,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from closecast.llm.columns import bind_once, empty_if_null
from closecast.llm.prefix_index import JoinStrategy, JaccardThreshold
from closecast.llm.set_join import SetSimilarityJoin, jaccard_similarity

# Articles and auxiliary verbs of English, German, French and Spanish.
ANCHORS = tuple("""
    a an the am is are was were be been being can could will would have has had do does did
    der die das den dem des ein eine einen ist sind war wird werden hat haben
    le la les un une du est sont était ont
    el los las una es son fue han
    """.split())

# Other function words of the same languages. Chains pass over these and over anchors.
STOP_WORDS = tuple("""
    and as at but by for from he her his i if in it its not of on or she that they this to we with you
    als auch auf aus bei er für im mit nach nicht sich sie und von zu
    au aux avec ce dans de elle en et il ne ou par pas pour que qui se sur
    al como con del lo más no o para pero por su y
    """.split())

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpotSigs:
    """How texts are signed and matched. A chain takes every `distance`-th content word, `chain` times.

    One in `content_anchor_every` of all possible content words starts a chain as well.
    """

    anchors: tuple[str, ...] = ANCHORS
    stop_words: tuple[str, ...] = STOP_WORDS
    distance: int = 1
    chain: int = 3
    similarity: float = 0.75
    content_anchor_every: int = 16

    def __post_init__(self) -> None:
        if (
            min(self.distance, self.chain, self.content_anchor_every) < 1
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "The similarity must be above 0 and at most 1, and the other numbers at least 1"
            )

    def signatures(self, text: Column | str) -> Column:
        """The sorted, distinct 64-bit hashes of a text's spot signatures. A chain may end early with the text."""

        def sign(words: Column) -> Column:
            passed_over = sorted(set(self.stop_words) - set(self.anchors))
            spots = array_distinct(
                bind_once(
                    F.filter(words, lambda word: ~word.isin(passed_over)), self._spots
                )
            )
            whole = array(xxhash64(words))
            return bind_once(
                spots,
                lambda found: when(
                    (F.size(found) == 0) & (F.size(words) > 0), whole
                ).otherwise(found),
            )

        words = regexp_extract_all(lower(empty_if_null(text)), lit(_WORD_PATTERN), 0)
        return sort_array(bind_once(words, sign))

    def length_partition(self, size: Column) -> Column:
        """A set's partition. Their bounds grow geometrically, so that a match is at most one partition away."""
        return floor(
            log(greatest(size, lit(1))) / math.log(1.001 / self.similarity)
        ).cast("int")

    def match(self, left: Column, right: Column) -> Column:
        """Whether two sets are similar enough. They are intersected only if their sizes allow it."""
        threshold = JaccardThreshold(self.similarity)
        sizes = (F.size(left), F.size(right))
        return threshold.allows(least(*sizes), *sizes) & threshold.allows(
            F.size(array_intersect(left, right)), *sizes
        )

    def sign(self, docs: DataFrame) -> DataFrame:
        """The rows with the `signatures` and the `fingerprint` of their `text`, replacing columns of those names."""
        signed = docs.withColumn("signatures", self.signatures("text"))
        return signed.withColumn("fingerprint", fingerprint(col("signatures")))

    def compare(self, signed: DataFrame, label: str, other: Column) -> DataFrame:
        """Compare each row's `signatures` with another set, such as that of a later version of its text.

        Adds or replaces `<label>_signatures`, `<label>_fingerprint`, the similarity `near_<label>`, which is 1 for
        two empty sets, and `matches_<label>`.
        """
        own = col("signatures")
        others = col(f"{label}_signatures")
        results = {
            f"{label}_fingerprint": fingerprint(others),
            f"near_{label}": jaccard_similarity(own, others),
            f"matches_{label}": self.match(own, others),
        }
        return signed.withColumn(f"{label}_signatures", other).withColumns(results)

    def join(self, signed: DataFrame) -> SetSimilarityJoin:
        """Match all rows of `doc_id` and `signatures`, which are read twice and so are best stored.

        The inverted index holds only each set's rarest signatures, once under its own length partition and once
        under the next. Empty sets match nothing. Each row counts, also if its id is null or repeated. The join's
        classes carry the row's other columns in the struct `others`.
        """

        def buckets(token: Column, size: Column) -> Column:
            partition = self.length_partition(size)
            return array(xxhash64(token, partition), xxhash64(token, partition + 1))

        contents = signed.select(
            "doc_id",
            fingerprint(col("signatures")).alias("key"),
            col("signatures").alias("content"),
            struct("*").dropFields("signatures").alias("others"),
        )
        return SetSimilarityJoin(
            contents,
            JoinStrategy(
                JaccardThreshold(self.similarity), lambda tokens: tokens, buckets
            ),
        )

    def classes(self, signed: DataFrame) -> DataFrame:
        """The rows with `n_signatures`, `length_partition` and `class_id` in place of their `signatures`.

        The class is the smallest `doc_id` that matches lead to. Input columns of those names are replaced.
        """
        added = {
            "n_signatures": col("size"),
            "length_partition": self.length_partition(col("size")),
            "class_id": col("class_id"),
        }
        classes = self.join(signed.drop(*added)).classes()
        return classes.select(
            "others.*", *(value.alias(name) for name, value in added.items())
        )

    def _spots(self, words: Column) -> Column:
        """The signatures in an array of anchors and content words."""
        places = array_compact(
            transform(words, lambda word, at: when(word.isin(*self.anchors), at))
        )

        def chains(content: Column) -> Column:
            # An anchor's place less the anchors before it is the number of content words before it.
            def after_anchor(place: Column, earlier: Column) -> Column:
                return self._signature(words[place], content, place - earlier)

            def after_content(word: Column, at: Column) -> Column:
                return when(
                    xxhash64(word) % self.content_anchor_every == 0,
                    self._signature(word, content, at + 1),
                )

            return array_compact(
                concat(
                    transform(places, after_anchor), transform(content, after_content)
                )
            )

        return bind_once(
            F.filter(words, lambda word: ~word.isin(*self.anchors)), chains
        )

    def _signature(self, anchor: Column, content: Column, first: Column) -> Column:
        """The hash of an anchor and its chain from that content word on; null if the chain is empty."""
        chain = [
            get(content, first + self.distance * link - 1)
            for link in range(1, self.chain + 1)
        ]
        return when(chain[0].isNotNull(), xxhash64(anchor, *chain))


def fingerprint(signatures: Column) -> Column:
    """A set of signatures as 32 hex digits, which are equal just for equal sets."""
    return substring(
        sha2(array_join(signatures.cast("array<string>"), ","), 256), 1, 32
    )
