"""Every job of the package by name, with the reference SQL that states its result.

``JOBS`` maps a job name to its function of ``(spark, tables_dir)``.
``REFERENCE_SQL`` maps a job name to plain SQL over the stored tables (as
views named after them) that returns the same rows; jobs whose result is
approximate, or which need iteration, have no entry and are tested another way.
"""

from __future__ import annotations

from registrar.plans import (
    capacity,
    courses,
    departments,
    exams,
    feed,
    lines,
    planning,
    quality,
    registration,
    reports_run,
    rooms,
)

JOBS = {
    # rooms and the weekly grid
    "room_slot_bookings": rooms.room_slot_bookings,
    "room_slot_occupancy": rooms.room_slot_occupancy,
    "room_vacancy_report": rooms.room_vacancy_report,
    "room_vacancy_as_written": rooms.room_vacancy_as_written,
    "room_vacancy_by_term": rooms.room_vacancy_by_term,
    "room_day_vacancy": rooms.room_day_vacancy,
    "campus_slot_load": rooms.campus_slot_load,
    "building_vacancy": rooms.building_vacancy,
    "free_room_slots": rooms.free_room_slots,
    "off_grid_bookings": rooms.off_grid_bookings,
    "double_booked_room_slots": rooms.double_booked_room_slots,
    "course_weekly_hours": rooms.course_weekly_hours,
    "cross_listed_course_groups": rooms.cross_listed_course_groups,
    # courses
    "course_term_enrolment": courses.course_term_enrolment,
    "course_average_enrolment": courses.course_average_enrolment,
    "course_enrolment_ranking": courses.course_enrolment_ranking,
    "top_courses_by_enrolment": courses.top_courses_by_enrolment,
    "top_courses_per_term": courses.top_courses_per_term,
    "course_enrolment_yoy": courses.course_enrolment_yoy,
    "course_offering_span": courses.course_offering_span,
    "case_variant_course_titles": courses.case_variant_course_titles,
    "section_size_histogram": courses.section_size_histogram,
    "course_enrolment_forecast": courses.course_enrolment_forecast,
    "course_section_counts": courses.course_section_counts,
    "term_course_metrics": courses.term_course_metrics,
    "large_course_report": courses.large_course_report,
    "report_tsv_round_trip": courses.report_tsv_round_trip,
    "approx_distinct_courses_by_term": courses.approx_distinct_courses_by_term,
    "approx_section_size_quantiles": courses.approx_section_size_quantiles,
    "frequent_courses": courses.frequent_courses,
    # exams
    "distinct_term_offerings": exams.distinct_term_offerings,
    "distinct_exam_offerings": exams.distinct_exam_offerings,
    "exam_schedule_mismatches": exams.exam_schedule_mismatches,
    "courses_without_exam": exams.courses_without_exam,
    "exams_without_class": exams.exams_without_class,
    "exam_coverage_by_term": exams.exam_coverage_by_term,
    "exam_room_conflicts": exams.exam_room_conflicts,
    "exam_day_load": exams.exam_day_load,
    "exam_room_overlaps": exams.exam_room_overlaps,
    # departments
    "dept_year_enrolment": departments.dept_year_enrolment,
    "dept_year_enrolment_by_campus": departments.dept_year_enrolment_by_campus,
    "dept_complete_histories": departments.dept_complete_histories,
    "dept_trend_fit": departments.dept_trend_fit,
    "dept_enrolment_forecast": departments.dept_enrolment_forecast,
    "dept_enrolment_forecast_least_squares": departments.dept_enrolment_forecast_least_squares,
    "dept_forecast_backtest": departments.dept_forecast_backtest,
    # raw export lines
    "parse_class_schedule_lines": lines.parse_class_schedule_lines,
    "parse_class_schedule_lines_quoted": lines.parse_class_schedule_lines_quoted,
    "parse_exam_schedule_lines": lines.parse_exam_schedule_lines,
    "parse_dept_enrolment_lines": lines.parse_dept_enrolment_lines,
    "quarantine_schedule_lines": lines.quarantine_schedule_lines,
    "schedule_lines_summary": lines.schedule_lines_summary,
    "room_vacancy_from_lines": lines.room_vacancy_from_lines,
    "exam_schedule_mismatches_from_lines": lines.exam_schedule_mismatches_from_lines,
    "course_enrolment_ranking_from_lines": lines.course_enrolment_ranking_from_lines,
    "large_course_report_from_lines": lines.large_course_report_from_lines,
    "dept_enrolment_forecast_from_lines": lines.dept_enrolment_forecast_from_lines,
    # data quality
    "clean_class_schedule": quality.clean_class_schedule,
    "quarantine_bad_enrolment": quality.quarantine_bad_enrolment,
    "duplicate_schedule_rows": quality.duplicate_schedule_rows,
    "schedule_quality_by_term": quality.schedule_quality_by_term,
    # change feed
    "dedupe_enrolment_updates": feed.dedupe_enrolment_updates,
    "current_section_enrolment": feed.current_section_enrolment,
    "section_enrolment_as_of": feed.section_enrolment_as_of,
    "apply_updates_to_schedule": feed.apply_updates_to_schedule,
    "live_large_course_report": feed.live_large_course_report,
    "hourly_update_counts": feed.hourly_update_counts,
    "late_updates_report": feed.late_updates_report,
    "section_enrolment_sessions": feed.section_enrolment_sessions,
    "incremental_schedule_load": feed.incremental_schedule_load,
    # registrations
    "exam_timetable": registration.exam_timetable,
    "exam_seating_plan": registration.exam_seating_plan,
    "student_exam_clashes": registration.student_exam_clashes,
    "courses_taken_together": registration.courses_taken_together,
    "enrolment_reconciliation": registration.enrolment_reconciliation,
    "section_waitlist_pressure": registration.section_waitlist_pressure,
    "seat_openings": registration.seat_openings,
    "course_recommendations": registration.course_recommendations,
    "overfull_section_moves": registration.overfull_section_moves,
    "enrolment_publication_lag": registration.enrolment_publication_lag,
    # room capacity
    "room_capacity_utilisation": capacity.room_capacity_utilisation,
    "rooms_needed_by_size": capacity.rooms_needed_by_size,
    "oversized_class_moves": capacity.oversized_class_moves,
    # planning summaries
    "meeting_pattern_mix": planning.meeting_pattern_mix,
    "term_enrolment_summary": planning.term_enrolment_summary,
    "dept_enrolment_share": planning.dept_enrolment_share,
    "building_vacancy_by_term": planning.building_vacancy_by_term,
    # the five timetable reports in one run
    "timetable_reports_run": reports_run.timetable_reports_run,
}

_MODULES = (capacity, courses, departments, exams, feed, lines, planning, quality, registration, rooms)

REFERENCE_SQL = {
    name: getattr(module, f"{name.upper()}_SQL")
    for name in JOBS
    for module in _MODULES
    if hasattr(module, f"{name.upper()}_SQL")
}

# Jobs whose rows come back in a defined order.
ORDERED = {
    "course_enrolment_ranking": ("avg_enrolled desc", "course"),
    "course_enrolment_ranking_from_lines": ("avg_enrolled desc", "course"),
    "top_courses_by_enrolment": ("avg_enrolled desc", "course"),
    "room_slot_occupancy": ("room", "day", "time_slot"),
    "room_vacancy_report": ("room",),
    "room_vacancy_from_lines": ("room",),
    "large_course_report": ("term",),
    "large_course_report_from_lines": ("term",),
    "dept_year_enrolment": ("dept", "year"),
    "dept_enrolment_forecast": ("dept", "year"),
    "dept_enrolment_forecast_from_lines": ("dept", "year"),
}
