"""Relational operators that give exact results and keep tasks balanced under data skew."""
