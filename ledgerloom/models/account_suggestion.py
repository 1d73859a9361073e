"""Suggests the account of a journal line from its description, side, voucher type and amount.

The model is naive Bayes over hashed terms. It trains in one pass, its size depends only on the
chart of accounts, and inference needs no shuffle.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.lines import gross_value
from ledgerloom.operators.chart import flag_known_accounts

_HASH_BUCKETS = 1 << 13
_SMOOTHING = 0.5


def suggest_account_codes(
    lines: DataFrame, accounts: DataFrame, from_year: int
) -> DataFrame:
    """Train on lines with known codes before ``from_year`` and suggest a code for all other lines.

    ``confidence`` is the model's probability for ``suggested_code``; it ranks suggestions well but
    is overconfident. Both are null if there is no training data. ``known_account`` indicates
    whether the line's own code is in the chart of accounts.
    """
    tokenized = flag_known_accounts(lines, accounts).withColumn(
        "terms", _extract_terms()
    )
    is_training = F.col("known_account") & (F.col("year") < from_year)
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_HASH_BUCKETS
    )
    hashed = hashing_tf.setBinary(True).transform(tokenized)
    training = hashed.filter(is_training)
    inference = hashed.filter(~is_training)

    # The classes are the chart's codes that are in use, so there is at most one per account.
    (codes,) = training.agg(F.sort_array(F.collect_set("account_code"))).first()
    suggestion, confidence = F.lit(None), F.lit(None)
    if codes:
        label = F.array_position(F.lit(codes), F.col("account_code")) - 1
        model = NaiveBayes(smoothing=_SMOOTHING).fit(
            training.withColumn("label", label)
        )
        inference = model.transform(inference).withColumn(
            "odds", vector_to_array("probability")
        )
        confidence = F.array_max("odds")
        suggestion = F.element_at(
            F.lit(codes), F.array_position("odds", confidence).cast("int")
        )
    return inference.select(
        "txn_id",
        "account_code",
        suggestion.cast("string").alias("suggested_code"),
        confidence.cast("double").alias("confidence"),
        "known_account",
    )


def suggestion_accuracy(suggestions: DataFrame) -> DataFrame:
    """Return one row with the accuracy of the suggestions on lines with a known account code."""
    is_correct = (F.col("suggested_code") == F.col("account_code")).cast("int")
    return suggestions.filter("known_account").agg(
        F.count("*").alias("lines_compared"), F.avg(is_correct).alias("accuracy")
    )


def _extract_terms() -> Column:
    """Tokenize the full description and append terms for the line's type and order of magnitude."""
    # Uppercasing first also normalizes special cases, such as the German sharp s to "ss".
    text = F.lower(F.upper(F.coalesce("description", F.lit(""))))
    words = F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)
    type_term = F.concat_ws(":", F.lit("kind"), "txn_type", "voucher_type")
    magnitude_term = F.concat_ws(":", F.lit("size"), F.floor(F.log2(gross_value() + 1)))
    return F.concat(words, F.array(type_term, magnitude_term))
