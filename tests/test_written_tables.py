"""Jobs that publish purchase tables leave the same table when they run twice."""

from tillroll.plans import purchases as P
from tillroll.sources import ShopTables


def rows(df):
    return sorted(map(str, df.collect()))


def test_facts_and_lines_are_repeatable(spark, sf001, tmp_path):
    t = ShopTables(spark, sf001)
    facts, lines = P.facts_of(t), P.lines_clean_from(t.purchase_lines, t.products, t.purchases)
    facts_path, clean, aside = (str(tmp_path / name) for name in ("facts", "clean", "aside"))
    for _ in range(2):
        P.write_facts(facts, facts_path)
        P.write_lines(lines, clean, aside)
        assert rows(spark.read.parquet(facts_path).select(*facts.columns)) == rows(facts)
        assert rows(spark.read.parquet(clean, aside)) == rows(lines)
        assert spark.read.parquet(aside).where("is_valid").isEmpty()
