"""Intervention assignment policies and allocation of a fixed budget across municipalities."""
