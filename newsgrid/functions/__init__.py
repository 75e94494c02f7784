"""Column-level functions: parsing raw text into typed values and theme lists."""
