"""Operators for preparing text, web pages, chats and embeddings for model training."""
