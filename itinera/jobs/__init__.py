"""End-to-end batch jobs: each reads its inputs, runs the operators and commits its tables to a warehouse."""
