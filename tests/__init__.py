"""Library tests. ``TEST_DATA_DIR`` points to the root directory of the sample datasets."""
