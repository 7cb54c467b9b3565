"""Jobs built from the operators: marts, incremental refreshes, the daily
run and reports."""
