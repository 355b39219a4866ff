"""Operators that prepare text, pages, vectors and chats for model training."""
