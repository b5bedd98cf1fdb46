"""OMOP and hospital study pipelines that build and store the index, labels, features and matrix."""
