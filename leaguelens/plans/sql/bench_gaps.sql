SELECT * FROM c_bench_gaps
