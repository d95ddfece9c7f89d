"""Tests for the library. All patients, stays and scores generated here are synthetic."""
