from panelkit.plans.refresh import changed_values, refresh_panel

SCHEMA = "name string, year int, gdp double, sites int"
OLD = [("a", 2000, 1.0, 5), ("a", 2001, 2.0, None), ("a", 2001, 3.0, None), ("b", 2000, None, 1), ("c", 2000, 1e9, 1)]
NEW = [("a", 2000, 1.0, 6), ("a", 2001, 3.0, None), ("c", 2000, 1e9 + 0.1, 1), ("d", 2002, 0.0, None)]
CHANGES = {("a", 2000, "sites", 5.0, 6.0), ("b", 2000, "sites", 1.0, None), ("d", 2002, "gdp", None, 0.0)}


def test_changes_are_added_revised_or_withdrawn_values(spark):
    old, new = spark.createDataFrame(OLD, SCHEMA), spark.createDataFrame(NEW, SCHEMA)
    assert {tuple(r) for r in changed_values(old, new).collect()} == CHANGES
    assert {(*r[:3], r[4], r[3]) for r in changed_values(new, old).collect()} == CHANGES


def test_refresh_brings_the_table_up_to_date_once(spark):
    old, new = spark.createDataFrame(OLD, SCHEMA), spark.createDataFrame(NEW, SCHEMA)
    assert refresh_panel(spark, old, "refreshed_here").where("old_value is not null").isEmpty()
    log = refresh_panel(spark, new, "refreshed_here")
    place = lambda: spark.sql("DESCRIBE TABLE EXTENDED panel.refreshed_here").where("col_name = 'Location'").first()[1]
    assert sorted(map(tuple, spark.table("panel.refreshed_here").collect()), key=str) == sorted(NEW, key=str)
    former = place()
    assert refresh_panel(spark, new.repartition(3), "refreshed_here").isEmpty() and place() == former
    assert {tuple(r) for r in log.collect()} == CHANGES
