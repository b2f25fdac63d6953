"""tagflow.operators"""
