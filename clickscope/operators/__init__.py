"""Generic DataFrame operators: joins, keyed aggregation, ranking and ordered events."""
