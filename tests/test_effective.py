from example_state import T0, tables, write

from strata.operators import effective, proposals
from strata.operators.proposals import effective_setting_values, quarantine
from strata.operators.tiers import of_plans
from strata.sources import Tables


def test_few_scopes_hold_only_overrides_of_their_clients_and_plans(spark, tmp_path, monkeypatch):
    """Overrides of 500 made-up clients and plans that no scope belongs to aren't joined."""
    data = tables()
    data["setting_overrides"] += [
        (level, 1000 + i, 910001 if level > 2 else None, 5, "7", None, "seed", T0)
        for level in (1, 2, 5, 6) for i in range(500)]
    t = Tables.at(spark, write(spark, str(tmp_path / "in"), data))
    proposed = spark.createDataFrame(
        [(1, 2, None, 5), (2, 11, None, 5), (2, 20, None, 5), (5, 1, 910001, 5),
         (6, 2, 910001, 5), (6, 20, 910001, 1), (6, 77, 910001, 5)],
        "level int, entity_id long, procedure_id long, setting_id int")
    held, cut = [], effective.cut

    def counted(rows):
        rows = cut(rows)
        held.append(rows.count())
        return rows

    monkeypatch.setattr(effective, "cut", counted)
    got = {(r.level, r.entity_id, r.setting_id): (r.value_effective, r.source_level)
           for r in effective_setting_values(t, proposed).collect()}
    assert got == {(1, 2, 5): ("0", 9), (2, 11, 5): ("30", 2), (2, 20, 5): ("0", 9),
                   (5, 1, 5): ("40", 5), (6, 2, 5): ("40", 5), (6, 20, 1): ("true", 6),
                   (6, 77, 5): ("0", 9)}
    assert held and max(held) < 10


def test_sheets_hold_only_clients_that_they_name(spark, tmp_path, monkeypatch):
    """500 made-up clients that no sheet names aren't looked up, and change no verdict."""
    data = tables()
    verdicts = lambda t: sorted(quarantine(t).select("sheet_id", "line_no", "accepted").collect())
    want = verdicts(Tables.at(spark, write(spark, str(tmp_path / "few"), data)))
    data["client_accounts"] += [(1000 + i, f"Elsewhere {i}", f"X{i}", True, T0) for i in range(500)]
    held, cut = [], proposals.cut

    def counted(rows):
        rows = cut(rows)
        if "external_client_id" in rows.columns:
            held.append(rows.count())
        return rows

    monkeypatch.setattr(proposals, "cut", counted)
    assert want and verdicts(Tables.at(spark, write(spark, str(tmp_path / "in"), data))) == want
    assert held and max(held) < 10


def test_tiers_and_amounts_of_some_plans(spark, tmp_path):
    """Tiers of 50 made-up plans besides those asked for are left out."""
    data = tables()
    data["plan_tiers"] += [(9000 + i, 9000 + i, 1, True, T0) for i in range(50)]
    t = Tables.at(spark, write(spark, str(tmp_path / "in"), data))
    plan = t.plan_tiers.filter("is_active").selectExpr("min(plan_id)").first()[0]
    near = of_plans(spark.createDataFrame([(plan,), (plan,), (None,)], "plan_id long"), t)
    tiers = near.plan_tiers.collect()
    assert {r.plan_id for r in tiers} == {plan}
    assert len(tiers) == t.plan_tiers.filter(f"plan_id = {plan}").count() < t.plan_tiers.count()
    active = {r.tier_id for r in tiers if r.is_active}
    assert {r.tier_id for r in near.tier_amounts.collect()} <= active
