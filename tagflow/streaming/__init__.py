"""tagflow.streaming"""
