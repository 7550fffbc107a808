"""Explicit schemas for the raw telemetry tables. Timestamps are in server local time, with no time zone."""

_TEMPDB_STRUCT = "struct<user_alloc bigint, user_dealloc bigint, internal_alloc bigint, internal_dealloc bigint>"

SCHEMAS = {
    "session_samples": f"""
        server_name string, sampled_at timestamp_ntz, session_id bigint,
        is_user_process boolean, is_collector boolean, status string,
        login_time timestamp_ntz, login_name string, nt_domain string, nt_username string, host_name string,
        program_name string, net_address string, cmd string, database_id bigint, database_name string,
        last_request_start_time timestamp_ntz, last_request_end_time timestamp_ntz,
        cpu_time bigint, logical_reads bigint, physical_reads bigint, writes bigint, memory_pages bigint,
        open_tran_count int, sql_handle string, input_buffer string,
        tempdb {_TEMPDB_STRUCT},
        settings struct<
            language string, quoted_identifier int, arithabort int, ansi_null_dflt_on int, ansi_defaults int,
            ansi_warnings int, ansi_padding int, ansi_nulls int, concat_null_yields_null int,
            isolation_level int, lock_timeout int, deadlock_priority int>,
        open_trans array<struct<
            transaction_id bigint, database_id bigint, database_name string, begin_time timestamp_ntz,
            log_records bigint, log_bytes bigint>>""",
    "request_samples": f"""
        server_name string, sampled_at timestamp_ntz, session_id bigint, request_id bigint,
        status string, command string, start_time timestamp_ntz, database_id bigint, database_name string,
        blocking_session_id bigint, wait_type string, wait_time bigint,
        sql_handle string, plan_handle string, start_offset int, end_offset int,
        cpu_time bigint, logical_reads bigint, physical_reads bigint, writes bigint, granted_pages bigint,
        query_cost double, percent_complete double, scheduler_id bigint,
        tasks array<struct<
            task_id bigint, scheduler_id bigint, wait_type string, wait_ms bigint, blocking_session_id bigint,
            resource string, runnable_ms bigint, physical_io bigint, context_switches bigint, thread_cpu_ms bigint,
            pending_io_ms array<bigint>, tempdb {_TEMPDB_STRUCT}>>""",
    "lock_samples": """
        server_name string, sampled_at timestamp_ntz, lock_address bigint, session_id bigint, request_id bigint,
        resource_type string, resource_subtype string, database_id bigint, database_name string,
        resource_description string, entity_id bigint, request_mode string, request_status string""",
    "wait_stats": """
        server_name string, sampled_at timestamp_ntz, wait_type string,
        waiting_tasks_count bigint, wait_time_ms bigint, max_wait_time_ms bigint, signal_wait_time_ms bigint""",
    "cached_batches": """
        server_name string, sql_handle string, database_id bigint, database_name string, object_id bigint,
        encrypted boolean, batch_text string,
        plans array<struct<plan_handle string, query_plan string>>,
        query_stats array<struct<
            plan_handle string, start_offset int, end_offset int, statement_plan string, recompiles bigint,
            creation_time timestamp_ntz, last_execution_time timestamp_ntz, execution_count bigint,
            total_worker_time bigint, total_elapsed_time bigint, last_elapsed_time bigint,
            total_logical_reads bigint, total_logical_writes bigint>>""",
    "event_records": """
        event_id bigint, server_name string, collected_at timestamp_ntz, utc_offset_hours int,
        file_name string, object_name string, ms_ticks bigint, record_ticks bigint, event_data string""",
    "backup_sets": """
        server_name string, backup_set_id bigint, database_name string, backup_type string,
        first_lsn decimal(25,0), last_lsn decimal(25,0),
        backup_start_date timestamp_ntz, backup_finish_date timestamp_ntz,
        backup_size bigint, recovery_model string, devices array<string>""",
    "agent_jobs": """
        server_name string, job_id string, job_name string, category string, owner_name string, enabled int,
        description string,
        steps array<struct<step_id int, step_name string, subsystem string, command string>>,
        schedules array<struct<
            schedule_id bigint, enabled int, freq_type int, freq_interval int, freq_relative_interval int,
            freq_recurrence_factor int, freq_subday_type int, freq_subday_interval int,
            active_start_time int, active_end_time int, next_run_date int, next_run_time int>>,
        run_history array<struct<step_id int, run_status int, run_date int, run_time int, run_duration int>>""",
    "fleet_polls": """
        poll_id bigint, server_name string, polled_at timestamp_ntz, error_text string, default_backup_share string,
        database_list array<struct<
            database_id bigint, name string, source_database_id bigint, create_date timestamp_ntz>>,
        database_files array<struct<
            database_id bigint, file_id bigint, physical_name string,
            num_of_reads bigint, io_stall_read_ms bigint, num_of_writes bigint, io_stall_write_ms bigint>>,
        disk_files array<string>,
        availability_groups array<struct<name string, primary_replica string>>,
        control_rows array<struct<subject string, detail01 string, detail02 string>>""",
    "deploy_requests": """
        deploy_id bigint, server_name string, database_name string, process string, status string,
        start_date timestamp_ntz, mod_date timestamp_ntz, notes string""",
    "catalog_objects": """
        server_name string, database_id bigint, object_id bigint, database_name string,
        schema_id bigint, schema_name string, object_name string, object_type string, module_text string,
        column_list array<struct<
            column_id int, name string, data_type string, max_length int, num_precision int, num_scale int,
            is_nullable boolean, identity_start bigint, identity_step bigint,
            default_name string, default_text string>>,
        check_list array<struct<name string, clause string>>,
        index_list array<struct<
            index_id int, name string, is_unique boolean, is_primary_key boolean,
            index_columns array<struct<column_id int, key_ordinal int, is_descending boolean, is_included boolean>>,
            usage_stats struct<user_seeks bigint, user_scans bigint, user_lookups bigint, user_updates bigint>>>,
        partition_list array<struct<
            hobt_id bigint, index_id int, allocation_unit_id bigint, row_count bigint,
            file_id bigint, first_page bigint, last_page bigint>>,
        stats_list array<struct<
            stats_id int, name string, auto_created boolean, user_created boolean, no_recompute boolean,
            filter_text string, column_ids array<int>>>""",
    "security_principals": """
        server_name string, database_id bigint, principal_id bigint, database_name string,
        principal_name string, principal_type string, sid string,
        default_schema string, default_database string, default_language string,
        is_policy_checked boolean, is_expiration_checked boolean, is_fixed_role boolean, owning_principal_id bigint,
        certificate struct<name string, issuer_name string, expiry_date timestamp_ntz>,
        member_of array<bigint>,
        permission_list array<struct<
            class_id int, major_id bigint, code string, permission_name string, state string, state_desc string,
            grantor_id bigint>>""",
    "session_options": """
        server_name string, sampled_at timestamp_ntz, session_id bigint,
        text_size int, date_format string, date_first int, row_count bigint""",
    "mail_profiles": """
        server_name string, profile_id bigint, profile_name string, description string,
        account_list array<struct<account_id bigint, sequence_number int>>""",
    "mail_accounts": """
        server_name string, account_id bigint, account_name string, email_address string, display_name string,
        replyto_address string, description string,
        mail_server struct<
            mailserver_name string, mailserver_type string, port int, username string,
            use_default_credentials boolean, enable_ssl boolean>""",
}
