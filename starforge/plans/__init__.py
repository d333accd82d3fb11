"""Composed jobs: warehouse loads, cleansing and repair runs, the nightly build and the cube session."""
