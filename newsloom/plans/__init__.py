"""End-to-end batch jobs: each reads its inputs, chains operators and writes to an output folder."""
