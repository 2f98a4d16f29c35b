"""Isolation forests (Liu, Ting and Zhou, 2008): serialization, training and login scoring."""
