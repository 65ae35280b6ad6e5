"""Readers: Parquet tables, JSON file trees and CSV folders."""
