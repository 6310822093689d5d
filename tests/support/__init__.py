"""Test helpers. All generated quotes, names and corrupt files are synthetic."""
