"""Jobs for preparing text corpora: filtering, duplicate removal, redaction, scoring, encoding and packing."""
