SELECT * FROM c_bench_by_position
