"""Jobs a data team runs: single-table loads, batches of loads, and reports over tables."""
