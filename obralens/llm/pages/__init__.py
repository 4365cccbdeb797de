"""Main text extraction from web pages: DOM parsing, node features, boosted trees and decoding."""
