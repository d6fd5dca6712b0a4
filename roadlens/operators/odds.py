"""What raises the odds of being killed when all other circumstances are held equal."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions import labels as L
from roadlens.session import stored
from roadlens.sources.tables import UNIT_KEY

PERSON_FACTORS = ("prsn_gndr_id", "prsn_airbag_id", "prsn_helmet_id", "prsn_age")
ODDS = "factor string, label string, n_persons bigint, n_killed bigint, odds_ratio double"


def circumstances(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons of the unit-person pairs with equal circumstances: ``terms`` (texts ``factor=label``, each
    once), ``killed`` (0 or 1) and ``n`` pairs.  Both sides are counted before they meet."""
    def term(factor: str, value: Column) -> Column:
        return F.concat(F.lit(f"{factor}="), value)

    of_unit = F.array(term("veh_body_styl_id", F.col("veh_body_styl_id")),
                      *[term("contrib_factr", F.col(c)) for c in L.FACTOR_COLUMNS])
    age = (F.floor(F.col("prsn_age") / 10) * 10).cast("string")
    of_person = F.array(*[term(c, age if c == "prsn_age" else F.col(c)) for c in PERSON_FACTORS])
    killed = F.coalesce(F.col("prsn_injry_sev_id") == L.KILLED, F.lit(False)).cast("int")
    u = units.groupBy(*UNIT_KEY, F.array_distinct(F.array_compact(of_unit)).alias("of_unit")) \
        .agg(F.count("*").alias("n_rows"))
    p = persons.groupBy(*UNIT_KEY, F.array_compact(of_person).alias("of_person"), killed.alias("killed")) \
        .agg(F.count("*").alias("n_persons"))
    return u.join(p, list(UNIT_KEY)) \
        .groupBy(F.array_sort(F.concat("of_unit", "of_person")).alias("terms"), "killed") \
        .agg(F.sum(F.col("n_rows") * F.col("n_persons")).alias("n"))


def adjusted_fatality_odds(units: DataFrame, persons: DataFrame) -> DataFrame:
    """The odds ratio of being killed for each label of the factors, from one logistic regression over all.

    The coefficients minimise the summed negative log-likelihood plus half their squares (without the
    intercept's), which keeps rare labels finite.  Pairs with equal circumstances are one weighted row, so
    training reads far fewer rows than there are persons.  There is no result if all or none are killed.
    """
    groups = stored(circumstances(units, persons))
    total, killed = groups.agg(F.sum("n"), F.sum(F.col("n") * F.col("killed"))).first()
    counts = groups.select(F.explode("terms").alias("term"), "n", "killed").groupBy("term") \
        .agg(F.sum("n").alias("n_persons"), F.sum(F.col("n") * F.col("killed")).alias("n_killed"))
    n_terms = counts.count()
    if not killed or killed == total or not n_terms:
        return groups.sparkSession.createDataFrame([], ODDS)
    encoder = CountVectorizer(inputCol="terms", outputCol="features", vocabSize=n_terms, binary=True).fit(groups)
    # The likelihood is averaged over all pairs in training, and so must the penalty be.
    model = LogisticRegression(labelCol="killed", weightCol="n", regParam=1 / total, standardization=False,
                               tol=1e-13, maxIter=1000).fit(encoder.transform(groups))
    odds = groups.sparkSession.createDataFrame(
        list(zip(encoder.vocabulary, model.coefficients.toArray().tolist())), "term string, coefficient double")
    return counts.join(odds, "term").select(
        F.substring_index("term", "=", 1).alias("factor"),
        F.expr("substring(term, instr(term, '=') + 1)").alias("label"), "n_persons", "n_killed", F.exp("coefficient").alias("odds_ratio"))
